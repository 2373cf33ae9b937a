SELECT state, source, source_id, 'anchor' AS lead_source, anchor_id AS lead_id, probability FROM link_two_passes
UNION ALL SELECT state, source, source_id, source, source_id, NULL FROM standardize_anchor
UNION ALL SELECT state, source, source_id, source, source_id, NULL FROM new_prospects
