-- uses: entries
SELECT
    label,
    split,
    batch_idx,
    count(*) AS interactions,
    count(*) FILTER (places > 1) AS spread,
    count(*) FILTER (places = 1 AND files = 1) AS single,
    count(*) FILTER (places = 1 AND files > 2) AS crowded,
    count(*) FILTER (places = 1 AND files = 2 AND shards = 1) AS pairs_one_shard,
    count(*) FILTER (places = 1 AND files = 2 AND shards = 2) AS pairs_two_shards,
    spread + single = 0 AS self_contained
FROM (
    SELECT
        label,
        split,
        batch_idx,
        count(*) AS files,
        count(DISTINCT archive_idx) AS shards,
        count(*) OVER (PARTITION BY interaction_key) AS places
    FROM entries
    GROUP BY label, split, batch_idx, interaction_key
)
GROUP BY label, split, batch_idx
