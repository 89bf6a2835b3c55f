-- uses: transcript_spans
WITH spoken AS (
    SELECT
        *,
        trim(text, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed,
        row_number() OVER in_order AS line,
        (lag(file_id) OVER in_order != file_id) IS TRUE AS changes_speaker
    FROM transcript_spans
    WHERE trimmed != ''
    WINDOW in_order AS (PARTITION BY interaction_key ORDER BY start_ms, file_id, pos)
)
SELECT
    interaction_key,
    turn_pos::int AS turn_pos,
    file_id,
    min(start_ms) AS start_ms,
    max(end_ms) AS end_ms,
    count(*) AS lines,
    string_agg(trimmed, ' ' ORDER BY line) AS text
FROM (
    SELECT
        *, sum(changes_speaker::int) OVER (PARTITION BY interaction_key ORDER BY line) AS turn_pos
    FROM spoken
)
GROUP BY ALL
