SELECT state, source, source_id, anchor_id, name_sim, street_sim, phone_sim, lat_eq, lon_eq, category_sim
FROM strict_comparisons
