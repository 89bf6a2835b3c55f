-- uses: vad_lines
SELECT
    speaker,
    count(DISTINCT file_id) AS recordings,
    count(*) AS lines,
    count(*) FILTER (is_usable AND is_speech IS NOT FALSE) AS speech_lines,
    sum(IF(is_usable AND is_speech IS NOT FALSE, end_ms - start_ms, 0))::bigint AS speech_ms
FROM vad_lines
WHERE speaker IS NOT NULL
GROUP BY speaker
