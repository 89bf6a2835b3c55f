-- uses: dyad_stretches
WITH recordings AS (
    SELECT
        person_key,
        sum(end_ms - start_ms)
            / sum(sum(end_ms - start_ms)) OVER (PARTITION BY interaction_key) AS share
    FROM dyad_stretches
    GROUP BY interaction_key, file_id, person_key
),
traits(names) AS (
    SELECT ['extraversion', 'agreeableness', 'conscientiousness', 'neuroticism', 'openness']
),
cells AS (
    SELECT
        'V' || vendor_id || '_P' || participant_id AS person_key,
        unnest((FROM traits)) AS trait,
        unnest([
            extraversion_raw, agreeableness_raw, conscientiousness_raw, neuroticism_raw,
            openness_raw
        ]) AS cell
    FROM participants
),
people AS (
    FROM (SELECT person_key, avg(share) AS share FROM recordings GROUP BY ALL)
    JOIN (
        SELECT person_key, trait, avg(DISTINCT cell::double) AS score
        FROM cells
        WHERE regexp_full_match(cell, '\d+(\.\d+)?')
        GROUP BY ALL
    ) USING (person_key)
)
SELECT
    trait,
    count(person_key) AS persons,
    IF(count(DISTINCT share) > 1 AND count(DISTINCT score) > 1, corr(share, score), NULL)
        AS pearson_r
FROM (SELECT unnest(names) AS trait FROM traits) LEFT JOIN people USING (trait)
GROUP BY trait
