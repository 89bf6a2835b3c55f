-- uses: cohort
SELECT *, row_number() OVER (ORDER BY session_key) - 1 AS list_pos
FROM (
    SELECT format('V{:0>2}_S{:0>4}', vendor_id, session_id) AS session_key, count(*) AS scored_rows
    FROM cohort
    WHERE has_all_scores
    GROUP BY ALL
)
