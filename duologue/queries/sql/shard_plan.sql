-- uses: requests, entries
SELECT DISTINCT printf('%s/%s/%04d/%04d.tar', label, split, batch_idx, archive_idx) AS shard_path, *
FROM (
    SELECT label, split, batch_idx, unnest(coalesce(archive_list, known_archives)) AS archive_idx
    FROM (
        SELECT label, split, archive_list, unnest(coalesce(batch_list, known_batches)) AS batch_idx
        FROM requests
        NATURAL LEFT JOIN (
            SELECT label, split, list(DISTINCT batch_idx) AS known_batches FROM entries GROUP BY ALL
        )
        WHERE kind = 'batch'
    )
    NATURAL LEFT JOIN (
        SELECT label, split, batch_idx, list(DISTINCT archive_idx) AS known_archives
        FROM entries
        GROUP BY ALL
    )
)
WHERE batch_idx >= 0 AND archive_idx >= 0
