-- uses: frames
WITH winners AS (
    SELECT
        file_id,
        [
            'Anger', 'Contempt', 'Disgust', 'Fear', 'Happiness', 'Neutral', 'Sadness', 'Surprise'
        ][vote] AS top_emotion,
        count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS top_share
    FROM frames
    WHERE is_good AND vote IS NOT NULL
    GROUP BY file_id, vote
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, vote) = 1
)
FROM (
    SELECT
        file_id,
        count(*) AS frames,
        avg(valence) AS mean_valence,
        stddev_pop(valence) AS sd_valence,
        avg(arousal) AS mean_arousal
    FROM frames
    WHERE is_good
    GROUP BY file_id
)
LEFT JOIN winners USING (file_id)
