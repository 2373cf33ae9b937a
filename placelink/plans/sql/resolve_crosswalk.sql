WITH entries AS (
    SELECT state, source, source_id, anchor_id, probability, pass_no AS part FROM link_two_passes
    UNION ALL SELECT state, NULL, NULL, anchor_id, NULL, 3 FROM unmatched_anchors
    UNION ALL SELECT state, source, source_id, NULL, NULL, 4 FROM new_prospects
)
SELECT state, anchor_id,
    if(source = 'reviews', source_id, NULL) AS reviews_id,
    if(source = 'chains', source_id, NULL) AS chains_id,
    if(source = 'care', source_id, NULL) AS care_id,
    if(source = 'hotels', source_id, NULL) AS hotels_id,
    state || printf('%08d', row_number() OVER (
        PARTITION BY state
        ORDER BY part, probability DESC, list_position(['reviews', 'chains', 'care', 'hotels'], source),
            source_id, anchor_id
    )) AS match_id
FROM entries
