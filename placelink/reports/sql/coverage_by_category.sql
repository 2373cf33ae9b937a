WITH covered AS (
    SELECT a.state, a.category, count(l.source) > 0 AS has_link, list(l.source) AS sources
    FROM standardize_anchor a LEFT JOIN link_two_passes l ON l.state = a.state AND l.anchor_id = a.source_id
    GROUP BY a.state, a.source_id, a.category
)
SELECT grain,
    if(contains(grain, 'state'), state, NULL) AS state,
    if(contains(grain, 'category'), category, NULL) AS category,
    count(*) AS anchors,
    count(*) FILTER (has_link) AS linked,
    count(*) FILTER (list_contains(sources, 'reviews')) AS with_reviews,
    count(*) FILTER (list_contains(sources, 'chains')) AS with_chains,
    count(*) FILTER (list_contains(sources, 'care')) AS with_care,
    count(*) FILTER (list_contains(sources, 'hotels')) AS with_hotels,
    linked / anchors AS linked_share
FROM (SELECT *, unnest(['state_category', 'state', 'category', 'all']) AS grain FROM covered)
GROUP BY 1, 2, 3
