-- Requests with the default scope filled in.
SELECT * REPLACE (
    coalesce(nullif(label, ''), 'improvised') AS label, coalesce(nullif(split, ''), 'dev') AS split
)
FROM fetch_requests
