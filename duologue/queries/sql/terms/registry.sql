-- The 50 objects of a recording.
SELECT
    *,
    IF(object_group = feature, feature, object_group || '/' || feature) AS directory
FROM (
    SELECT unnest(groups) AS object_group, extension, feature
    FROM (
        VALUES
            (['audio'], 'wav', ['audio']),
            (['video'], 'mp4', ['video']),
            (['smplh'], 'npy', [
                'body_pose', 'global_orient', 'is_valid', 'left_hand_pose', 'right_hand_pose',
                'translation'
            ]),
            (['boxes_and_keypoints'], 'npy', ['box', 'is_valid_box', 'keypoints']),
            (['movement', 'movement_v4'], 'npy', [
                'EmotionArousalToken', 'EmotionValenceToken', 'FAUToken', 'FAUValue',
                'alignment_head_rotation', 'alignment_translation', 'emotion_arousal',
                'emotion_scores', 'emotion_valence', 'expression', 'frame_latent',
                'gaze_encodings', 'head_encodings', 'hypernet_features', 'is_valid'
            ]),
            (['movement_v4'], 'npy', ['is_occluded', 'pred_vertices']),
            (['metadata'], 'jsonl', ['transcript', 'vad']),
            (['annotations'], 'json', ['1P-IS', '1P-R', '3P-IS', '3P-R', '3P-V'])
    ) kinds(groups, extension, features), unnest(features) listed(feature)
)
