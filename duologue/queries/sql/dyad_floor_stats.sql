-- uses: dyad_stretches
WITH edges AS (
    SELECT *, unnest([start_ms, end_ms]) AS at_ms, unnest([1, -1]) AS step FROM dyad_stretches
),
slices AS (
    SELECT
        *,
        sum(step * (channel + 1)) OVER by_time AS talking,
        coalesce(lead(at_ms) OVER by_time - at_ms, 0) AS length_ms
    FROM edges
    WINDOW by_time AS (PARTITION BY interaction_key ORDER BY at_ms)
)
SELECT
    interaction_key,
    sum(length_ms)::bigint AS duration_ms,
    sum(IF(talking = 1, length_ms, 0))::bigint AS only_0_ms,
    sum(IF(talking = 2, length_ms, 0))::bigint AS only_1_ms,
    sum(IF(talking = 3, length_ms, 0))::bigint AS overlap_ms,
    sum(IF(talking = 0, length_ms, 0))::bigint AS silence_ms,
    count(*) FILTER (step = 1 AND is_backchannel AND channel = 0) AS backchannels_0,
    count(*) FILTER (step = 1 AND is_backchannel AND channel = 1) AS backchannels_1
FROM slices
GROUP BY interaction_key
