-- Each record's link in a later run beside its link in an earlier one.
SELECT state, source, source_id, n.anchor_id, n.probability, n.pass_no,
    o.anchor_id AS old_anchor_id, o.probability AS old_probability,
    CASE WHEN o.anchor_id IS NULL THEN 'added'
        WHEN n.anchor_id IS NULL THEN 'removed'
        WHEN n.anchor_id <> o.anchor_id THEN 'moved'
        ELSE 'kept'
    END AS outcome
FROM $later n FULL JOIN $earlier o USING (state, source, source_id)
