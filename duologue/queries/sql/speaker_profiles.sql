-- uses: stretches
SELECT
    person_key,
    recordings,
    len(lengths) AS stretches,
    list_sum(lengths)::bigint AS speech_ms,
    lengths[(len(lengths) + 1) // 2] AS median_ms,
    lengths[(9 * len(lengths) + 9) // 10] AS p90_ms,
    lengths[-1] AS longest_ms
FROM (
    SELECT
        person_key,
        count(DISTINCT file_id) AS recordings,
        list_sort(list(end_ms - start_ms)) AS lengths
    FROM stretches
    GROUP BY person_key
)
