-- uses: key_matches
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY key_pos) - 1 AS group_pos,
    key_text AS session_key,
    list(file_id ORDER BY line_no)[:IF(files_per_session >= 1, files_per_session, -1)] AS file_ids
FROM key_matches
WHERE kind = 'session'
GROUP BY request_id, max_groups, files_per_session, key_pos, key_text
QUALIFY coalesce(max_groups, 0) < 1 OR group_pos < max_groups
