WITH centres AS (
    SELECT state, zip, median(lat) AS lat, median(lon) AS lon
    FROM located_records WHERE source = 'anchor' GROUP BY ALL HAVING count(*) >= 3
)
SELECT state, source, source_id, zip, r.lat, r.lon, c.lat AS centre_lat, c.lon AS centre_lon,
    ${distance a=r b=c} AS distance_m
FROM located_records r JOIN centres c USING (state, zip)
WHERE distance_m > 25000
