-- uses: checked_keys, key_matches
SELECT
    request_id, key_pos, kind, label, split, key_text,
    IF(canonical_key IS NULL, 'malformed', 'unknown') AS problem
FROM checked_keys ANTI JOIN key_matches USING (request_id, key_pos)
