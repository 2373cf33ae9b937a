SELECT e.state, e.source, e.source_id, a.source_id AS anchor_id,
    coalesce(e.zip = a.zip AND e.house_number = a.house_number, false) AS by_zip_number,
    coalesce(e.city = a.city AND e.name = a.name, false) AS by_city_name,
    coalesce(e.city = a.city AND e.address = a.address, false) AS by_city_address,
    coalesce(e.lat = a.lat AND e.lon = a.lon AND (e.lat <> 0 OR e.lon <> 0), false) AS by_point
FROM pool_external_feeds e JOIN standardize_anchor a USING (state)
WHERE by_zip_number OR by_city_name OR by_city_address OR by_point
