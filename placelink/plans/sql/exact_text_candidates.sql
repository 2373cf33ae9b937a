-- Every pair that the MinHash search is meant to find.
WITH shingled AS MATERIALIZED (
    SELECT state, source, source_id, name || ' ' || address AS whole,
        list_distinct(list_transform(range(1, length(whole) - 1), lambda i: whole[i:i + 2])) AS runs
    FROM clean_records WHERE name <> '' AND address <> ''
), spread AS (
    SELECT state, source, source_id, len(runs) AS total, unnest(runs) AS run FROM shingled
)
SELECT state, e.source, e.source_id, a.source_id AS anchor_id,
    count(*) / (max(e.total) + max(a.total) - count(*)) AS jaccard
FROM spread e JOIN spread a USING (state, run)
WHERE e.source <> 'anchor' AND a.source = 'anchor'
GROUP BY ALL
HAVING jaccard >= 0.7
