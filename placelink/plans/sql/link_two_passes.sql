SELECT * FROM link_strict_pass
UNION ALL
SELECT state, source, source_id, anchor_id, probability, 2
FROM score_relaxed_pairs
WHERE decision <> 'rejected'
QUALIFY row_number() OVER (PARTITION BY state, source, source_id ORDER BY probability DESC, anchor_id) = 1
