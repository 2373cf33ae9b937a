WITH outcomes AS (
    SELECT state, source, source_id, pass_no FROM link_two_passes
    UNION SELECT state, 'anchor', anchor_id, pass_no FROM link_two_passes
), cells AS (
    SELECT state, unnest(['anchor', 'reviews', 'chains', 'care', 'hotels']) AS source FROM list_states
)
SELECT c.state, c.source,
    (SELECT count(*) FROM raw_rows r WHERE r.state = c.state AND r.source = c.source) AS raw_rows,
    count(source_id) AS records,
    count(*) FILTER (pass_no = 1) AS linked_pass_1,
    count(*) FILTER (pass_no = 2) AS linked_pass_2,
    count(source_id) FILTER (pass_no IS NULL) AS unlinked,
    count(source_id) = 0 AS is_empty
FROM cells c
LEFT JOIN clean_records USING (state, source)
LEFT JOIN outcomes USING (state, source, source_id)
GROUP BY c.state, c.source
