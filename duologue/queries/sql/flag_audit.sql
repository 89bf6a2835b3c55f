-- uses: manifest, served
WITH flags AS (
    SELECT
        file_id,
        unnest(['has_annotation_1p', 'has_annotation_3p', 'has_imitator_movement']) AS flag,
        unnest([has_annotation_1p, has_annotation_3p, has_imitator_movement]) AS flag_value,
        unnest(['annotations:1P', 'annotations:3P', 'movement:']) AS claimed
    FROM entries
    WHERE file_id IN (SELECT file_id FROM manifest JOIN remote_objects USING (path))
)
SELECT *, CASE
    WHEN flag_value = 1 AND served_objects = 0 THEN 'promised_absent'
    WHEN flag_value IS DISTINCT FROM 1 AND served_objects > 0 THEN 'unflagged_present'
END AS problem
FROM (
    SELECT
        file_id, flag, flag_value,
        count(*) FILTER (path IN (SELECT path FROM served)) AS served_objects
    FROM flags JOIN manifest USING (file_id)
    WHERE starts_with(object_group || ':' || feature, claimed)
    GROUP BY file_id, flag, flag_value
)
WHERE problem IS NOT NULL
