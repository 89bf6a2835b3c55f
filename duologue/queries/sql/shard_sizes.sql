-- uses: entries
SELECT *, sum(size_gb) OVER (PARTITION BY label, split, batch_idx) AS batch_gb
FROM (
    SELECT
        shard_path, label, split, batch_idx, archive_idx,
        count(*) AS recordings,
        size_bytes / pow(1024, 3) AS size_gb
    FROM entries LEFT JOIN shard_archives ON path = shard_path
    GROUP BY ALL
)
