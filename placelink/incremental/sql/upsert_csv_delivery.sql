WITH kept AS (
    SELECT * FROM clean_records WHERE source IN ('chains', 'care', 'hotels')
), sent AS MATERIALIZED (
    SELECT * FROM ${on_delivery query=clean_records} WHERE source IN ('chains', 'care', 'hotels')
)
SELECT *, 'inserted' AS outcome FROM sent ANTI JOIN kept USING (state, source, source_id)
UNION ALL SELECT *, 'untouched' FROM kept ANTI JOIN sent USING (state, source, source_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM kept)
UNION ALL SELECT *, 'updated' FROM (FROM sent EXCEPT FROM kept) SEMI JOIN kept USING (state, source, source_id)
