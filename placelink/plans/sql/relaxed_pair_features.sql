SELECT state, source, source_id, anchor_id,
    name_sim, address_sim, street_sim, house_number_sim, lat_eq, lon_eq, category_sim
FROM relaxed_comparisons
