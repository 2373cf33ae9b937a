SELECT state, source_id AS anchor_id, name, address, city, zip, category, phone, lat, lon
FROM standardize_anchor a
ANTI JOIN link_two_passes l ON l.state = a.state AND l.anchor_id = a.source_id
