-- uses: key_matches
SELECT
    request_id,
    key_pos,
    file_id,
    row_number() OVER (PARTITION BY request_id ORDER BY key_pos, line_no) - 1 AS result_pos
FROM key_matches
WHERE kind != 'file'
