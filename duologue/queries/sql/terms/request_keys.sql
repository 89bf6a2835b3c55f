-- uses: requests
SELECT *, generate_subscripts(key_list, 1) - 1 AS key_pos, unnest(key_list) AS key_text
FROM requests
WHERE kind IN ('file', 'interaction', 'session')
