-- uses: entries
WITH expected AS (
    SELECT *, folder || '/' || file_id || unnest(['.wav', '.mp4', '.json', '.npz']) AS path
    FROM entries
),
bundles AS (
    SELECT shard_path, folder, file_id, count(*) FILTER (size_bytes > 0) = 4 AS is_present
    FROM expected LEFT JOIN local_files USING (path)
    GROUP BY ALL
)
SELECT
    shard_path,
    IF(EXISTS (FROM local_files WHERE starts_with(path, folder || '/')), 'partial', 'absent')
        AS state,
    count(*) AS recordings,
    count(*) FILTER (is_present) AS present_recordings,
    (SELECT size_bytes FROM shard_archives WHERE path = shard_path) AS size_bytes
FROM bundles
GROUP BY shard_path, folder
HAVING NOT bool_and(is_present)
