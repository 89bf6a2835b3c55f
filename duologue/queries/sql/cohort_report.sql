-- uses: cohort
SELECT
    *,
    printf('%.2f%%', round_even(10000 * cohort_rows / nullif(total_rows, 0), 0) / 100)
        AS cohort_of_total,
    printf('%.2f%%', round_even(10000 * scored_rows / nullif(cohort_rows, 0), 0) / 100)
        AS scored_of_cohort,
    printf('%.2f%%', round_even(10000 * scored_rows / nullif(total_rows, 0), 0) / 100)
        AS scored_of_total
FROM (
    SELECT
        (SELECT count(*) FROM interaction_rows) AS total_rows,
        count(*) AS cohort_rows,
        count(*) FILTER (has_all_scores) AS scored_rows
    FROM cohort
)
