-- uses: entries, filled_relationships, filled_prompts, filled_participants
WITH offered(source, key_text, cells) AS (
    SELECT 'relationships', 'V' || vendor_id || '_S' || session_id, [*COLUMNS(*)]
    FROM filled_relationships
    UNION ALL
    SELECT 'prompts', prompt_hash, [*COLUMNS(*)] FROM filled_prompts
    UNION ALL
    SELECT 'participants', 'V' || vendor_id || '_P' || participant_id, [*COLUMNS(*)]
    FROM filled_participants
),
used(source, key_text, interaction_key) AS (
    SELECT 'relationships', session_key, interaction_key FROM entries
    UNION ALL
    SELECT 'prompts', interaction_id, interaction_key FROM entries
    UNION ALL
    SELECT 'participants', person_key, interaction_key FROM entries
)
SELECT
    source,
    key_text,
    CASE
        WHEN count(cells) = 0 THEN 'missing'
        WHEN count(interaction_key) = 0 THEN 'unused'
        WHEN count(DISTINCT cells) > 1 THEN 'conflicting'
        WHEN count(cells) > 1 THEN 'repeated'
    END AS problem,
    count(cells) AS metadata_rows,
    count(DISTINCT interaction_key) AS interactions
FROM (FROM offered UNION ALL BY NAME FROM used)
WHERE key_text IS NOT NULL
GROUP BY source, key_text
HAVING problem IS NOT NULL
