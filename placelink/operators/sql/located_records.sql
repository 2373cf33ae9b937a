-- The records with a point on the globe other than (0, 0).
SELECT * FROM clean_records WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
