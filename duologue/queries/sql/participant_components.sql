-- uses: entries
WITH RECURSIVE met AS (
    SELECT DISTINCT a.person_key, b.person_key AS other
    FROM entries a JOIN entries b USING (interaction_key)
),
reached(person_key, origin) AS (
    SELECT person_key, person_key FROM met GROUP BY ALL HAVING person_key = min(other)
    UNION
    SELECT other, origin FROM reached JOIN met USING (person_key) WHERE origin < other
)
SELECT person_key, partners, component, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT person_key, count(*) - 1 AS partners FROM met GROUP BY ALL)
JOIN (SELECT person_key, min(origin) AS component FROM reached GROUP BY ALL) USING (person_key)
