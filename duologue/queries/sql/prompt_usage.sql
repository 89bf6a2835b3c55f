-- uses: entries
SELECT
    * EXCLUDE (a, b),
    instr('NMP', a[2]) - 2 AS agency_a,
    instr('NMP', a[4]) - 2 AS communion_a,
    instr('NMP', b[2]) - 2 AS agency_b,
    instr('NMP', b[4]) - 2 AS communion_b
FROM (
    SELECT
        interaction_id AS prompt_id,
        count(DISTINCT interaction_key) AS interactions,
        count(DISTINCT person_key) AS persons,
        count(DISTINCT vendor_id) AS vendors
    FROM entries
    GROUP BY ALL
)
LEFT JOIN (
    SELECT prompt_hash AS prompt_id, min(ipc_a) AS a
    FROM prompts
    WHERE regexp_full_match(ipc_a, 'A[NMP]C[NMP]')
    GROUP BY ALL HAVING count(DISTINCT ipc_a) = 1
) USING (prompt_id)
LEFT JOIN (
    SELECT prompt_hash AS prompt_id, min(ipc_b) AS b
    FROM prompts
    WHERE regexp_full_match(ipc_b, 'A[NMP]C[NMP]')
    GROUP BY ALL HAVING count(DISTINCT ipc_b) = 1
) USING (prompt_id)
