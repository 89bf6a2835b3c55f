-- uses: interaction_rows
-- Naturalistic conversations with a known relationship, with withheld cells as null.
SELECT
    *,
    'V' || vendor_id || '_S' || session_id || '_I' || interaction_id AS interaction_key,
    list_count([*COLUMNS('.*_raw')]) = 10 AS has_all_scores
FROM (SELECT nullif(nullif(COLUMNS(*), 'Undisclosed'), '') FROM interaction_rows)
WHERE label = 'naturalistic' AND interaction_type = 'ipc_conversation' AND relationship IS NOT NULL
