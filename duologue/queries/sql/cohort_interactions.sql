-- uses: cohort
SELECT
    interaction_key, participant_1_id, participant_2_id, relationship, relationship_detail,
    ipc_a, ipc_b, has_all_scores
FROM cohort
