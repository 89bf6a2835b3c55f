-- uses: frames, dyad_stretches
WITH timed AS (
    SELECT *, floor(frame_idx::bigint * 1000 / 30) AS at_ms
    FROM frames SEMI JOIN dyad_stretches USING (file_id)
    WHERE is_good
),
heard AS (
    SELECT
        t.*,
        count(*) FILTER (s.file_id = t.file_id) AS own,
        count(*) FILTER (s.file_id != t.file_id) AS partner
    FROM timed t
    LEFT JOIN dyad_stretches s
        ON s.interaction_key = t.interaction_key AND s.start_ms <= at_ms AND at_ms < s.end_ms
    GROUP BY ALL
)
SELECT
    file_id,
    ['silent', 'speaking', 'listening', 'both'][1 + own + 2 * partner] AS state,
    count(*) AS frames,
    avg(arousal) AS mean_arousal,
    avg(valence) AS mean_valence,
    avg(activity) AS mean_activity
FROM heard
GROUP BY ALL
