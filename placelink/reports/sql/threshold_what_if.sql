WITH runs AS (
    SELECT 70 AS threshold_pct, * FROM ${link_two_passes threshold=0.7}
    UNION ALL SELECT 80, * FROM ${link_two_passes threshold=0.8}
    UNION ALL SELECT 90, * FROM ${link_two_passes threshold=0.9}
    UNION ALL SELECT 95, * FROM ${link_two_passes threshold=0.95}
)
SELECT threshold_pct,
    count(*) FILTER (pass_no = 1) AS strict_links,
    count(*) FILTER (pass_no = 2) AS relaxed_links,
    count(*) FILTER (pass_no = 2 AND probability <= threshold_pct / 100) AS rescued_links,
    (SELECT count(*) FROM pool_external_feeds) - count(pass_no) AS unlinked_externals,
    (SELECT count(*) FROM standardize_anchor)
        - count(DISTINCT (state, anchor_id)) FILTER (pass_no > 0) AS unlinked_anchors
FROM (SELECT unnest([70, 80, 90, 95]) AS threshold_pct)
LEFT JOIN runs USING (threshold_pct)
GROUP BY threshold_pct
