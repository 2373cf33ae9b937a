WITH own_pairs AS MATERIALIZED (
    SELECT state, source, source_id, anchor_id, probability
    FROM score_strict_pairs SEMI JOIN link_strict_pass USING (state, source, source_id)
    UNION ALL SELECT state, source, source_id, anchor_id, probability FROM score_relaxed_pairs
), ranked AS (
    SELECT state, source, source_id, anchor_id, p.probability,
        lead(anchor_id) OVER standing AS rival_anchor_id, lead(p.probability) OVER standing AS rival_probability,
        pass_no IS NOT NULL AS linked
    FROM own_pairs p LEFT JOIN link_two_passes USING (state, source, source_id, anchor_id)
    WINDOW standing AS (
        PARTITION BY state, source, source_id ORDER BY pass_no NULLS LAST, p.probability DESC, anchor_id
    )
    QUALIFY row_number() OVER standing = 1
)
SELECT * EXCLUDE (linked),
    CASE WHEN NOT linked AND probability > 0.6 THEN 'near_miss'
        WHEN linked AND round(probability - rival_probability, 9) < 0.05 THEN 'close_call'
        WHEN linked AND probability <= 0.9 THEN 'rescued'
    END AS reason
FROM ranked
WHERE reason IS NOT NULL
