-- uses: entries
SELECT
    label,
    split,
    batch_idx,
    row_number() OVER (PARTITION BY label, split ORDER BY batch_idx) - 1 AS batch_pos,
    list_sort(list(DISTINCT archive_idx)) AS archives,
    count(*) AS recordings
FROM entries
GROUP BY label, split, batch_idx
