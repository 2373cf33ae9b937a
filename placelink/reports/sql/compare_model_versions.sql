WITH trial AS (SELECT * FROM ${link_two_passes version=2})
SELECT state, source, source_id, old_anchor_id, old_probability,
    anchor_id AS new_anchor_id, probability AS new_probability, outcome
FROM ${link_changes earlier=link_two_passes later=trial}
WHERE outcome <> 'kept'
