-- uses: catalog_lines
-- The first complete line of each recording.
SELECT *, folder || '.tar' AS shard_path
FROM catalog_lines
WHERE folder IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
