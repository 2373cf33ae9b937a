WITH members AS (
    SELECT r.*, if(anchor_id IS NULL, r.source, 'anchor') AS lead_source, coalesce(anchor_id, r.source_id) AS lead_id,
        lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0) AS has_point,
        row_number() OVER (
            ORDER BY probability DESC NULLS FIRST, list_position(['reviews', 'chains', 'care', 'hotels'], r.source),
                r.source_id
        ) AS place
    FROM clean_records r LEFT JOIN link_two_passes USING (state, source, source_id)
)
SELECT state, lead_source AS source, lead_id AS source_id,
    arg_min(nullif(COLUMNS('^(name|address|city|zip|category)\z'), ''), place),
    arg_min(nullif(phone, 0), place) AS phone,
    arg_min(lat, place) FILTER (has_point) AS lat,
    arg_min(lon, place) FILTER (has_point) AS lon,
    coalesce(list_sort(list(m.source_id) FILTER (m.source = 'reviews')), []) AS reviews_ids,
    coalesce(list_sort(list(m.source_id) FILTER (m.source = 'chains')), []) AS chains_ids,
    coalesce(list_sort(list(m.source_id) FILTER (m.source = 'care')), []) AS care_ids,
    coalesce(list_sort(list(m.source_id) FILTER (m.source = 'hotels')), []) AS hotels_ids
FROM members m
GROUP BY state, lead_source, lead_id
