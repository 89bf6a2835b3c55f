-- uses: checked_keys
SELECT
    request_id,
    key_pos,
    kind,
    key_text,
    canonical_key IS NOT NULL AS is_valid,
    regexp_extract(canonical_key, '^V(\d+)', 1) AS vendor_id,
    regexp_extract(canonical_key, '_S(\d+)', 1) AS session_id,
    nullif(regexp_extract(canonical_key, '_I(\d+)', 1), '') AS interaction_id,
    nullif(regexp_extract(canonical_key, '_P(\w+)', 1), '') AS participant_id,
    canonical_key
FROM checked_keys
