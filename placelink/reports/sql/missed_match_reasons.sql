SELECT j.state, j.source, j.source_id, j.anchor_id, l.anchor_id AS linked_anchor_id,
    CASE WHEN j.e.zip IS NULL OR j.a.zip IS NULL THEN 'no_zip'
        WHEN j.e.zip <> j.a.zip THEN 'other_zip'
        WHEN l.anchor_id IS NOT NULL THEN 'linked_elsewhere'
        WHEN EXISTS (FROM link_strict_pass c WHERE c.state = j.state AND c.anchor_id = j.anchor_id) THEN 'anchor_closed'
        ELSE 'low_score'
    END AS reason,
    s.probability AS strict_probability, r.probability AS relaxed_probability
FROM judged_pairs j
LEFT JOIN score_strict_pairs s USING (state, source, source_id, anchor_id)
LEFT JOIN score_relaxed_pairs r USING (state, source, source_id, anchor_id)
LEFT JOIN link_two_passes l USING (state, source, source_id)
WHERE is_match AND (l.anchor_id IS NULL OR l.anchor_id <> j.anchor_id)
