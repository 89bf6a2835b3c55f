SELECT
    *,
    regexp_extract(path, '(?s)^(.*)/', 1) AS directory,
    regexp_extract(path, '[^/]*$') AS name
FROM local_files
