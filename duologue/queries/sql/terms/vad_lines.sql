-- Each voice-activity line once, with its span in milliseconds.
SELECT DISTINCT
    *,
    try_cast(floor(start_s * 1000 + 0.5) AS bigint) AS start_ms,
    try_cast(floor(end_s * 1000 + 0.5) AS bigint) AS end_ms,
    (0 <= start_ms AND start_ms < end_ms AND end_ms < 1000000000) IS TRUE AS is_usable,
    regexp_matches(file_id, '^V\d+_S\d+_I\d+_P\w') AS has_valid_id
FROM vad_segments
