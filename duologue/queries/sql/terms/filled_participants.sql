-- uses: blanks
SELECT CASE WHEN NOT list_contains((SELECT list(cell) FROM blanks), COLUMNS(*)) THEN COLUMNS(*) END
FROM participants
