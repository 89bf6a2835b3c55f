-- uses: registry
-- The objects that can be fetched and lie at the path of some recording's object.
SELECT path, published_at, size_bytes, at_.label, at_.split, at_.file_id, object_group, feature
FROM (
    SELECT *, regexp_extract(
        path,
        '^([^/]+)/([^/]+)/(.+)/(V\d+_S\d+_I\d+_P\w[^/]*)\.(\w+)$',
        ['label', 'split', 'directory', 'file_id', 'extension']
    ) AS at_
    FROM remote_objects
    WHERE http_status = 200 AND content IS NOT NULL
)
JOIN registry ON registry.directory = at_.directory AND registry.extension = at_.extension
