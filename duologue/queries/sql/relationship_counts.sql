-- uses: cohort
SELECT
    relationship_detail,
    count(*) AS interactions,
    row_number() OVER (ORDER BY count(*) DESC, relationship_detail) - 1 AS count_pos
FROM cohort
WHERE relationship_detail IS NOT NULL
GROUP BY relationship_detail
