SELECT state, source, source_id, name, address, city, zip, category, phone, lat, lon
FROM pool_external_feeds
ANTI JOIN link_two_passes USING (state, source, source_id)
