-- uses: frames
WITH paired AS (
    FROM frames
    WHERE is_good AND valence IS NOT NULL
    QUALIFY count(DISTINCT file_id) OVER (PARTITION BY interaction_key) = 2
)
SELECT
    a.interaction_key,
    lag_frames,
    count(*) AS frames,
    CASE WHEN count(DISTINCT a.valence) > 1 AND count(DISTINCT b.valence) > 1
        THEN corr(a.valence, b.valence)
    END AS pearson_r
FROM (SELECT *, unnest(generate_series(-15, 15)) AS lag_frames FROM paired) a
JOIN paired b
    ON a.interaction_key = b.interaction_key AND a.file_id < b.file_id
    AND b.frame_idx = a.frame_idx + lag_frames
GROUP BY a.interaction_key, lag_frames
HAVING count(*) >= 30
