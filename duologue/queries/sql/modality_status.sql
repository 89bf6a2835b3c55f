-- uses: entries, local_names
SELECT
    file_id,
    max(directory) AS directory,
    max(path) FILTER (name LIKE '%.mp4') AS video_path,
    max(path) FILTER (name LIKE '%.wav') AS audio_path,
    coalesce(list(path ORDER BY path) FILTER (is_data AND name LIKE '%.json%'), []) AS json_paths,
    coalesce(
        list(path ORDER BY path)
            FILTER (is_data AND name LIKE '%.npz%' AND name NOT LIKE '%.json%'),
        []
    ) AS npz_paths,
    count(path) AS available_files,
    4 AS total_files
FROM entries
LEFT JOIN (SELECT *, name[-4:] NOT IN ('.mp4', '.wav') AS is_data FROM local_names)
    ON directory = folder AND split_part(name, '.', 1) = file_id
GROUP BY file_id
