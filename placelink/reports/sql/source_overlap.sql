WITH feeds AS (
    SELECT unnest(['care', 'chains', 'hotels', 'reviews']) AS feed
), covered AS (
    SELECT list(source) AS sources FROM link_two_passes GROUP BY state, anchor_id
), counted AS (
    SELECT a.feed AS source_a, b.feed AS source_b,
        (SELECT count(*) FROM covered WHERE list_contains(sources, a.feed)) AS anchors_a,
        (SELECT count(*) FROM covered WHERE list_contains(sources, b.feed)) AS anchors_b,
        (SELECT count(*) FROM covered WHERE list_has_all(sources, [a.feed, b.feed])) AS shared
    FROM feeds a JOIN feeds b ON a.feed < b.feed
)
SELECT *, shared / nullif(anchors_a + anchors_b - shared, 0) AS jaccard FROM counted
