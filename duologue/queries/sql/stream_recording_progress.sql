-- uses: served
SELECT
    label,
    split,
    file_id,
    count(*) AS objects,
    list_sort(list(DISTINCT object_group)) AS object_groups,
    min(published_at) AS first_at,
    max(published_at) AS last_at,
    (list(published_at ORDER BY published_at) FILTER (feature IN ('audio', 'vad')))[2] AS ready_at
FROM served
GROUP BY label, split, file_id
