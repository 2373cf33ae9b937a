SELECT state, source, source_id, anchor_id, probability, 1 AS pass_no
FROM score_strict_pairs
WHERE probability > $threshold
QUALIFY row_number() OVER (PARTITION BY state, source, source_id ORDER BY probability DESC, anchor_id) = 1
