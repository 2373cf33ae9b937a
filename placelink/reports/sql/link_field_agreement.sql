WITH sides AS (
    SELECT source, pass_no,
        unnest(['name', 'address', 'city', 'category', 'phone']) AS field,
        nullif(unnest([name, address, city, category, nullif(phone, 0)::VARCHAR]), '') AS own,
        nullif(unnest(
            [anchor_name, anchor_address, anchor_city, anchor_category, nullif(anchor_phone, 0)::VARCHAR]
        ), '') AS other
    FROM enrich_links
)
SELECT source, pass_no, field, count(*) AS links,
    count(*) FILTER (own = other) AS agreeing,
    count(*) FILTER (own <> other) AS differing,
    count(own) FILTER (other IS NULL) AS only_external,
    count(other) FILTER (own IS NULL) AS only_anchor,
    count(*) FILTER (own IS NULL AND other IS NULL) AS neither
FROM sides
GROUP BY ALL
