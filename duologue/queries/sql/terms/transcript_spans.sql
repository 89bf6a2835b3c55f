-- Each transcript line with a valid id and a usable span, once.
SELECT DISTINCT
    *,
    try_cast(floor(start_s * 1000 + 0.5) AS bigint) AS start_ms,
    try_cast(floor(end_s * 1000 + 0.5) AS bigint) AS end_ms,
    regexp_extract(file_id, '^(V\d+_S\d+_I\d+)_P\w', 1) AS interaction_key
FROM transcript_lines
WHERE 0 <= start_ms AND start_ms < end_ms AND end_ms < 1000000000 AND interaction_key != ''
