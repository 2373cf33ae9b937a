SELECT source, category, anchor_category,
    sum(count(*)) OVER (PARTITION BY source, category)::BIGINT AS links,
    count(*) AS agreeing, agreeing / links AS agreeing_share
FROM enrich_links
WHERE category <> '' AND anchor_category <> ''
GROUP BY source, category, anchor_category
QUALIFY row_number() OVER (PARTITION BY source, category ORDER BY count(*) DESC, anchor_category) = 1
