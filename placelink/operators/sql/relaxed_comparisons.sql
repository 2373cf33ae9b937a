-- The compared pairs of the relaxed pass.
WITH candidates AS (
    SELECT * FROM zip_pairs
    ANTI JOIN link_strict_pass linked USING (state, source, source_id)
    ANTI JOIN link_strict_pass taken USING (state, anchor_id)
)
SELECT * FROM ${compared pairs=candidates}
