-- uses: request_keys
-- Requested keys without trailing text, or null if they are malformed.
SELECT *, nullif(CASE kind
    WHEN 'file' THEN regexp_extract(key_text, '^V\d+_S\d+_I\d+_P\w+')
    WHEN 'interaction' THEN regexp_extract(key_text, '^V\d+_S\d+_I\d+')
    ELSE regexp_extract(key_text, '^V\d+_S\d+')
END, '') AS canonical_key
FROM request_keys
