-- For numbered nodes and undirected edges (a, b), the least node that each node is connected to.
WITH RECURSIVE arcs AS (
    SELECT a, b FROM $edges UNION SELECT b, a FROM $edges
), reached(node, origin) AS (
    SELECT node, node FROM $nodes
    UNION
    SELECT b, origin FROM reached JOIN arcs ON a = node WHERE origin < b
)
SELECT node, min(origin) AS lead_node FROM reached GROUP BY node
