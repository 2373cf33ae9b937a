WITH listings AS MATERIALIZED (
    SELECT source, source_id, dense_rank() OVER (ORDER BY source, source_id) AS node, ${ten_digits text=phone} AS digits
    FROM raw_rows WHERE source IN ('care', 'hotels') AND source_id IS NOT NULL
), nodes AS (
    SELECT DISTINCT source, source_id, node FROM listings
), numbers AS (
    SELECT DISTINCT node, digits FROM listings WHERE digits <> repeat(digits[1], 10)
), edges AS (
    SELECT x.node AS a, y.node AS b FROM numbers x JOIN numbers y USING (digits)
), grouped AS MATERIALIZED (
    SELECT * FROM ${least_connected nodes=nodes edges=edges}
), sizes AS (
    SELECT lead_node, count(DISTINCT node) AS group_size, count(DISTINCT digits) AS group_phones
    FROM grouped LEFT JOIN numbers USING (node) GROUP BY lead_node
)
SELECT n.source, n.source_id, head.source AS lead_source, head.source_id AS lead_id, group_size, group_phones
FROM grouped JOIN sizes USING (lead_node) JOIN nodes n USING (node) JOIN nodes head ON head.node = lead_node
