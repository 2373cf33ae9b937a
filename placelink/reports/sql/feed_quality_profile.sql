SELECT source, state, count(*) AS records,
    count(*) FILTER (coalesce(name, '') = '') AS no_name,
    count(*) FILTER (coalesce(address, '') = '') AS no_address,
    count(*) FILTER (coalesce(category, '') = '') AS no_category,
    count(*) FILTER (NOT regexp_full_match(coalesce(house_number, ''), '[0-9]+')) AS odd_house_number,
    count(*) FILTER (NOT regexp_full_match(coalesce(zip, ''), '[0-9]{5}')) AS bad_zip,
    count(*) FILTER (phone < 1000000000) AS bad_phone,
    count(*) FILTER (
        lat IS NULL OR lon IS NULL OR abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0)
    ) AS bad_point
FROM clean_records
GROUP BY ALL
