-- Each frame with a valid id once, with values that are not finite as null.
SELECT DISTINCT
    file_id,
    frame_idx,
    is_valid IS TRUE AS is_good,
    regexp_extract(file_id, '^(V\d+_S\d+_I\d+)_P\w', 1) AS interaction_key,
    IF(isfinite(emotion_valence), emotion_valence::double, NULL) AS valence,
    IF(isfinite(emotion_arousal), emotion_arousal::double, NULL) AS arousal,
    CASE WHEN len(emotion_scores) = 8 AND len([x FOR x IN emotion_scores IF isfinite(x)]) = 8
        THEN list_position(emotion_scores, list_max(emotion_scores))
    END AS vote,
    CASE WHEN len(fau_values) = 24 AND len([x FOR x IN fau_values IF isfinite(x)]) = 24
        THEN list_sum(fau_values::double[])
    END AS activity
FROM face_frames
WHERE interaction_key != ''
