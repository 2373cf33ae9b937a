-- The records of either side that the strict pass does not link.
SELECT * FROM clean_records
ANTI JOIN link_strict_pass USING (state, source, source_id)
ANTI JOIN (SELECT state, 'anchor' AS source, anchor_id AS source_id FROM link_strict_pass) taken
    USING (state, source, source_id)
