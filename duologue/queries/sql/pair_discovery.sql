-- uses: takes
SELECT
    interaction_key,
    count(*) AS takes,
    list(path ORDER BY stem, path) AS paths,
    count(DISTINCT directory) AS folders,
    count(*) = 2 AS is_pair
FROM takes
GROUP BY interaction_key
