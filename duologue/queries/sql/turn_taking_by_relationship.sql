-- uses: cohort, shifts
WITH kinds AS (
    SELECT DISTINCT interaction_key, relationship_detail
    FROM cohort
    WHERE relationship_detail IS NOT NULL
),
per_dyad AS (
    SELECT
        interaction_key,
        count(*) FILTER (is_backchannel) AS backchannels,
        (max(end_ms) - min(start_ms)) / 60000 AS minutes
    FROM dyad_stretches
    GROUP BY interaction_key
),
gaps AS (
    SELECT relationship_detail, list_sort(list(offset_ms)) AS offsets
    FROM kinds JOIN shifts USING (interaction_key)
    GROUP BY relationship_detail
)
SELECT
    relationship_detail,
    dyads,
    coalesce(len(offsets), 0) AS shifts,
    offsets[(len(offsets) + 1) // 2] AS median_offset_ms,
    len([ms FOR ms IN offsets IF ms < 0]) / len(offsets) AS overlapping_share,
    backchannels_per_minute
FROM (
    SELECT
        relationship_detail,
        count(*) AS dyads,
        sum(backchannels) / sum(minutes) AS backchannels_per_minute
    FROM kinds JOIN per_dyad USING (interaction_key)
    GROUP BY relationship_detail
)
LEFT JOIN gaps USING (relationship_detail)
