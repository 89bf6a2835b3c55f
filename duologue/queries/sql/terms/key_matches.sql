-- uses: request_keys, entries
-- Each requested key with each entry that it selects.
SELECT k.*, e.file_id, e.line_no
FROM request_keys k JOIN entries e ON k.kind = 'file' AND e.file_id = k.key_text
UNION ALL
SELECT k.*, e.file_id, e.line_no
FROM request_keys k JOIN entries e USING (label, split)
WHERE k.kind = 'interaction' AND e.interaction_key = k.key_text
UNION ALL
SELECT k.*, e.file_id, e.line_no
FROM request_keys k JOIN entries e USING (label, split)
WHERE k.kind = 'session' AND e.session_key = k.key_text
