SELECT state, source, source_id, anchor_id, probability,
    CASE WHEN probability > $threshold THEN 'accepted'
        WHEN probability > 0.6 AND name_sim > 0.8 AND address_sim > 0.75 THEN 'rescued'
        ELSE 'rejected'
    END AS decision
FROM ${scored features=relaxed_comparisons pass_no=2}
