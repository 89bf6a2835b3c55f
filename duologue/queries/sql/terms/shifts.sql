-- uses: dyad_stretches
-- Consecutive floor stretches of different recordings.
SELECT
    interaction_key,
    lag(file_id) OVER by_start AS from_file_id,
    file_id AS to_file_id,
    start_ms AS at_ms,
    start_ms - lag(end_ms) OVER by_start AS offset_ms
FROM dyad_stretches
WHERE NOT is_backchannel
WINDOW by_start AS (PARTITION BY interaction_key ORDER BY start_ms)
QUALIFY from_file_id != to_file_id
