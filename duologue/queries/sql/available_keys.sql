-- uses: entries
SELECT
    label,
    split,
    key_type,
    key_text,
    row_number() OVER (PARTITION BY label, split, key_type ORDER BY key_text) - 1 AS key_pos,
    count(*) AS recordings
FROM (
    SELECT
        label,
        split,
        unnest(['session', 'interaction', 'file']) AS key_type,
        unnest([session_key, interaction_key, file_id]) AS key_text
    FROM entries
)
GROUP BY label, split, key_type, key_text
