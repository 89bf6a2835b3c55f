-- uses: stretches
-- The stretches of interactions in which exactly two recordings have any.
SELECT
    *,
    dense_rank() OVER (PARTITION BY interaction_key ORDER BY file_id) - 1 AS channel,
    EXISTS (
        FROM stretches other
        WHERE other.interaction_key = own.interaction_key AND other.file_id != own.file_id
            AND other.start_ms <= own.start_ms AND own.end_ms <= other.end_ms
            AND (other.end_ms - other.start_ms > own.end_ms - own.start_ms
                OR other.file_id < own.file_id)
    ) AS is_backchannel
FROM stretches own
WHERE interaction_key IN (
    SELECT interaction_key FROM stretches GROUP BY ALL HAVING count(DISTINCT file_id) = 2
)
