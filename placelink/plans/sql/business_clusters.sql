WITH nodes AS MATERIALIZED (
    SELECT state, source, source_id, row_number() OVER (ORDER BY state, source, source_id) AS node FROM clean_records
), ties AS (
    SELECT state, source_a, id_a, source_b, id_b FROM lookalike_records
    UNION ALL SELECT state, source, source_id, 'anchor', anchor_id FROM link_two_passes
), edges AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b
    FROM ties t
    JOIN nodes x ON x.state = t.state AND x.source = source_a AND x.source_id = id_a
    JOIN nodes y ON y.state = t.state AND y.source = source_b AND y.source_id = id_b
)
SELECT n.state, n.source, n.source_id, head.source AS lead_source, head.source_id AS lead_id,
    count(*) OVER (PARTITION BY lead_node) AS cluster_size,
    count(*) FILTER (n.source = 'anchor') OVER (PARTITION BY lead_node) AS cluster_anchors
FROM ${least_connected nodes=nodes edges=edges} c
JOIN nodes n ON n.node = c.node
JOIN nodes head ON head.node = lead_node
