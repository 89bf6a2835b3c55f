-- uses: vad_lines
-- A recording's speech, merged wherever it overlaps or touches.
SELECT
    file_id,
    regexp_extract(file_id, '^V\d+_S\d+_I\d+') AS interaction_key,
    regexp_extract(file_id, '^V\d+') || regexp_extract(file_id, '_P\w+') AS person_key,
    min(start_ms) AS start_ms,
    max(end_ms) AS end_ms
FROM (
    SELECT *, sum(opens::int) OVER (PARTITION BY file_id ORDER BY start_ms, pos) AS stretch
    FROM (
        SELECT *, start_ms > coalesce(max(end_ms) OVER earlier, -1) AS opens
        FROM vad_lines
        WHERE is_usable AND has_valid_id AND is_speech IS NOT FALSE
        WINDOW earlier AS (
            PARTITION BY file_id ORDER BY start_ms, pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
)
GROUP BY file_id, stretch
