WITH outcomes AS (
    SELECT source AS feed, is_match, pass_no IS NOT NULL AS linked
    FROM judged_pairs FULL JOIN link_two_passes USING (state, source, source_id, anchor_id)
)
SELECT source,
    count(*) FILTER (linked AND is_match) AS tp,
    count(*) FILTER (linked AND NOT is_match) AS fp,
    count(*) FILTER (NOT linked AND is_match) AS fn,
    count(*) FILTER (NOT linked AND NOT is_match) AS tn,
    count(*) FILTER (linked AND is_match IS NULL) AS unjudged_links,
    tp / nullif(tp + fp, 0) AS match_precision,
    tp / nullif(tp + fn, 0) AS match_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT unnest(['reviews', 'chains', 'care', 'hotels', 'all']) AS source)
LEFT JOIN outcomes ON source IN (feed, 'all')
GROUP BY source
