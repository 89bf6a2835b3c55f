-- uses: catalog_lines, filled_relationships, filled_prompts, filled_participants
-- One row per interaction and combination of matching metadata rows.
SELECT
    i.*,
    r.* EXCLUDE (vendor_id, session_id),
    q.* EXCLUDE (prompt_hash),
    a.* EXCLUDE (vendor_id, participant_id),
    b.* EXCLUDE (vendor_id, participant_id)
FROM (
    SELECT
        vendor_id,
        session_id,
        interaction_id,
        string_agg(DISTINCT participant_id, '|' ORDER BY participant_id) AS participant_ids,
        min(participant_id) AS participant_1_id,
        list_sort(list(DISTINCT participant_id))[2] AS participant_2_id,
        coalesce(
            string_agg(DISTINCT label, '|' ORDER BY label) FILTER (label NOT IN (FROM blanks)), ''
        ) AS label
    FROM catalog_lines
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id, session_id, interaction_id
) i
LEFT JOIN filled_relationships r ON r.vendor_id = i.vendor_id AND r.session_id = i.session_id
LEFT JOIN filled_prompts q ON q.prompt_hash = i.interaction_id
LEFT JOIN (
    SELECT vendor_id, participant_id, COLUMNS('.*_raw') AS "participant_1_\0"
    FROM filled_participants
) a ON a.vendor_id = i.vendor_id AND a.participant_id = i.participant_1_id
LEFT JOIN (
    SELECT vendor_id, participant_id, COLUMNS('.*_raw') AS "participant_2_\0"
    FROM filled_participants
) b ON b.vendor_id = i.vendor_id AND b.participant_id = i.participant_2_id
