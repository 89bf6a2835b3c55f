-- uses: entries, registry
SELECT
    file_id,
    object_group,
    feature,
    printf('%s/%s/%s/%s.%s', label, split, directory, file_id, extension) AS path
FROM (SELECT *, unnest((SELECT list(registry) FROM registry), recursive := true) FROM entries)
