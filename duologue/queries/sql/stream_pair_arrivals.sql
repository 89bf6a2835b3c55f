-- uses: takes
SELECT
    interaction_key,
    a.path AS first_path,
    b.path AS second_path,
    greatest(a.modified_at, b.modified_at) AS ready_at,
    abs(epoch_us(a.modified_at) - epoch_us(b.modified_at)) // 1000000 AS wait_seconds
FROM takes a JOIN takes b USING (interaction_key)
WHERE a.stem < b.stem AND abs(epoch_us(a.modified_at) - epoch_us(b.modified_at)) <= 86400000000
