-- The features of both passes, for pairs of records e and a.
SELECT * EXCLUDE (e, a),
    ${text_similarity a=e.name b=a.name} AS name_sim,
    ${text_similarity a=e.address b=a.address} AS address_sim,
    ${text_similarity a=e.street b=a.street} AS street_sim,
    ${text_similarity a=e.category b=a.category} AS category_sim,
    round(greatest(0, 1 - abs(e.phone - a.phone) / 200), 9) AS phone_sim,
    CASE WHEN regexp_full_match(e.house_number || ' ' || a.house_number, '[0-9]+ [0-9]+')
            AND abs(try_cast(e.house_number AS DOUBLE) - try_cast(a.house_number AS DOUBLE)) < 200
        THEN round(1 - abs(e.house_number::DOUBLE - a.house_number::DOUBLE) / 200, 9)
        ELSE 0
    END AS house_number_sim,
    coalesce(e.lat = a.lat, false)::DOUBLE AS lat_eq,
    coalesce(e.lon = a.lon, false)::DOUBLE AS lon_eq
FROM $pairs
