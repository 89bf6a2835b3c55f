-- uses: frames
WITH indices AS (
    SELECT file_id, unnest(generate_series(0, max(frame_idx))) AS frame_idx
    FROM frames
    GROUP BY file_id
),
lost AS (
    SELECT *, frame_idx - row_number() OVER (PARTITION BY file_id ORDER BY frame_idx) AS run
    FROM indices LEFT JOIN frames USING (file_id, frame_idx)
    WHERE is_good IS NOT TRUE
)
SELECT
    file_id,
    min(frame_idx) AS first_frame,
    max(frame_idx) AS last_frame,
    count(*) AS frames,
    count(*) FILTER (is_good IS NULL) AS absent_frames
FROM lost
GROUP BY file_id, run
