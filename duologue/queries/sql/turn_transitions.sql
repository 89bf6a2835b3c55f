-- uses: shifts
SELECT
    interaction_key,
    row_number() OVER (PARTITION BY interaction_key ORDER BY at_ms) - 1 AS shift_pos,
    * EXCLUDE (interaction_key)
FROM shifts
