WITH offers AS (
    SELECT state, anchor_id,
        unnest(['name', 'address', 'city', 'category', 'phone']) AS field,
        unnest([name, address, city, category, nullif(phone, 0)::VARCHAR]) AS value,
        unnest([anchor_name, anchor_address, anchor_city, anchor_category, nullif(anchor_phone, 0)::VARCHAR]) AS own,
        source, source_id, probability
    FROM enrich_links
)
SELECT * EXCLUDE (own), count(DISTINCT value) OVER (PARTITION BY state, anchor_id, field) > 1 AS is_disputed
FROM offers
WHERE value <> '' AND coalesce(own, '') = ''
QUALIFY row_number() OVER (
    PARTITION BY state, anchor_id, field
    ORDER BY probability DESC, list_position(['reviews', 'chains', 'care', 'hotels'], source), source_id
) = 1
