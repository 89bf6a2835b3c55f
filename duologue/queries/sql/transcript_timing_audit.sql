-- uses: transcript_spans, stretches
WITH flagged AS (
    SELECT *, start_ms > coalesce(max(end_ms) OVER earlier, -1) AS opens
    FROM transcript_spans
    WINDOW earlier AS (
        PARTITION BY file_id ORDER BY start_ms, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
merged AS (
    SELECT file_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms
    FROM (
        SELECT *, sum(opens::int) OVER (PARTITION BY file_id ORDER BY start_ms, pos) AS run
        FROM flagged
    )
    GROUP BY file_id, run
),
trials AS (
    SELECT file_id, shift, sum(greatest(
        0, least(m.end_ms + shift, s.end_ms) - greatest(m.start_ms + shift, s.start_ms)
    ))::bigint AS shared_ms
    FROM (SELECT *, unnest(generate_series(-2000, 2000, 100)) AS shift FROM merged) m
    JOIN stretches s USING (file_id)
    GROUP BY file_id, shift
)
SELECT
    file_id,
    (SELECT sum(end_ms - start_ms)::bigint FROM merged WHERE file_id = trials.file_id)
        AS transcript_ms,
    max(shared_ms) FILTER (shift = 0) AS overlap_ms,
    first(shift ORDER BY shared_ms DESC, abs(shift), shift) AS best_shift_ms,
    max(shared_ms) AS best_overlap_ms
FROM trials
GROUP BY file_id
