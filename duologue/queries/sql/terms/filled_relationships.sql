-- uses: blanks
SELECT * REPLACE (regexp_replace(vendor_id, '^V', '') AS vendor_id)
FROM (
    SELECT
        CASE WHEN NOT list_contains((SELECT list(cell) FROM blanks), COLUMNS(*)) THEN COLUMNS(*) END
    FROM relationships
)
