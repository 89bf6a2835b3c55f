-- uses: local_names
-- WAV files with an id anywhere in their stem.
SELECT
    *,
    name[:-5] AS stem,
    regexp_extract(stem, '(V\d+_S\d+_I\d+)_P\d+', 1) AS interaction_key
FROM local_names
WHERE name LIKE '%.wav' AND interaction_key != ''
