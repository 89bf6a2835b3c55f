-- uses: manifest
SELECT
    path,
    CASE ending
        WHEN '.wav' THEN 'audio' WHEN '.mp4' THEN 'video' WHEN '.npy' THEN 'tensor'
        WHEN '.jsonl' THEN 'metadata' WHEN '.json' THEN 'annotation' ELSE 'other'
    END AS modality,
    CASE modality
        WHEN 'tensor' THEN steps[-3] || ':' || steps[-2]
        WHEN 'metadata' THEN 'metadata:' || steps[-2]
        WHEN 'annotation' THEN 'annotations:' || steps[-2]
    END AS bundle_key,
    CASE WHEN modality != 'other' AND regexp_matches(steps[-1], '^V\d+_S\d+_I\d+_P\w')
        THEN left(steps[-1], -len(ending))
    END AS file_id,
    path IN (SELECT path FROM manifest) AS in_manifest
FROM (
    SELECT path, split(path, '/') AS steps, regexp_extract(path, '\.[^.]*$') AS ending
    FROM remote_objects
)
