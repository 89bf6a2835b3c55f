-- uses: request_keys, entries
SELECT
    request_id, key_pos, key_text AS file_id, e.file_id IS NOT NULL AS found,
    e.label, e.split, folder, shard_path
FROM request_keys LEFT JOIN entries e ON e.file_id = key_text
WHERE kind = 'file'
