-- uses: key_matches
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY min(key_pos)) - 1 AS pair_pos,
    key_text AS interaction_key,
    files[1] AS first_file_id,
    files[2] AS second_file_id
FROM (
    SELECT request_id, max_groups, key_pos, key_text, list(file_id ORDER BY line_no) AS files
    FROM key_matches
    WHERE kind = 'interaction'
    GROUP BY ALL HAVING count(*) >= 2
)
GROUP BY request_id, max_groups, key_text, files
QUALIFY coalesce(max_groups, 0) < 1 OR pair_pos < max_groups
