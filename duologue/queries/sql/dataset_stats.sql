-- uses: entries
SELECT
    coalesce(session_key, 'V' || vendor_id, 'all') AS scope,
    ['session', 'vendor', NULL, 'corpus'][grouping(vendor_id, session_key) + 1] AS level,
    count(DISTINCT vendor_id) AS vendors,
    count(DISTINCT session_key) AS sessions,
    count(DISTINCT interaction_key) AS interactions,
    count(DISTINCT person_key) AS persons,
    count(*) AS recordings
FROM entries
GROUP BY ROLLUP (vendor_id, session_key)
