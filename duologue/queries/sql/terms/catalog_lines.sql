-- uses: blanks
-- Every line of the catalog with the fields and keys of its id, and its folder if it is complete.
SELECT
    * EXCLUDE (id),
    nullif(id.v, '') AS vendor_id,
    nullif(id.s, '') AS session_id,
    nullif(id.i, '') AS interaction_id,
    nullif(id.p, '') AS participant_id,
    'V' || vendor_id || '_S' || session_id AS session_key,
    session_key || '_I' || interaction_id AS interaction_key,
    'V' || vendor_id || '_P' || participant_id AS person_key,
    CASE WHEN id.v != '' AND label NOT IN (FROM blanks) AND split NOT IN (FROM blanks)
            AND NOT contains(file_id || label || split, '/') AND batch_idx >= 0 AND archive_idx >= 0
        THEN printf('%s/%s/%04d/%04d', label, split, batch_idx, archive_idx)
    END AS folder
FROM (
    SELECT *, regexp_extract(file_id, '^V(\d+)_S(\d+)_I(\d+)_P(\w+)', ['v', 's', 'i', 'p']) AS id
    FROM filelist
)
