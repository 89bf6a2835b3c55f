-- uses: key_matches, manifest, served
WITH wanted AS (
    SELECT DISTINCT request_id, file_id, path
    FROM key_matches JOIN manifest USING (file_id)
    WHERE CASE object_group
        WHEN 'audio' THEN true
        WHEN 'video' THEN include_video IS NOT FALSE
        ELSE feature_groups IS NULL OR list_contains(feature_groups, object_group)
            OR path LIKE '%.npy' AND list_contains(feature_groups, 'features')
    END
),
unmatched AS (FROM request_keys ANTI JOIN key_matches USING (request_id, key_pos))
SELECT
    r.request_id,
    count(DISTINCT wanted.file_id) AS recordings,
    (SELECT count(*) FROM unmatched WHERE unmatched.request_id = r.request_id) AS unmatched_keys,
    count(wanted.path) AS wanted_objects,
    count(served.path) AS served_objects,
    coalesce(sum(size_bytes), 0)::bigint AS served_bytes
FROM requests r
LEFT JOIN wanted ON wanted.request_id = r.request_id
LEFT JOIN served ON served.path = wanted.path
WHERE kind IN ('file', 'interaction', 'session')
GROUP BY r.request_id
