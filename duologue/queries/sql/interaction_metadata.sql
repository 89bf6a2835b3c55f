-- uses: entries
SELECT
    label, split, interaction_key, session_key, vendor_id, session_id, interaction_id,
    list(participant_id ORDER BY line_no) AS participants,
    count(*) AS num_participants,
    list(file_id ORDER BY line_no) AS file_ids,
    arg_min(batch_idx, line_no) AS batch_idx,
    arg_min(archive_idx, line_no) AS archive_idx
FROM entries
GROUP BY ALL
