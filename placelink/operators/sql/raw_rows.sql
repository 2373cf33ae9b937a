-- The rows of the eight listing tables under common column names, with coordinates as text.
SELECT 'anchor' AS source, 'anchor_places' AS table_name, [0, 0, row_seq] AS arrival, row_seq,
    place_id AS source_id, name, address, NULL::VARCHAR AS address_2, city, state, zip, phone_number AS phone,
    if(isnan(latitude), NULL, latitude::VARCHAR) AS latitude,
    if(isnan(longitude), NULL, longitude::VARCHAR) AS longitude, category
FROM anchor_places
UNION ALL
SELECT 'reviews', 'review_listings', [0, 0, row_seq], row_seq, listing_id, name, address_1, address_2, city, state,
    zip, NULL, if(isnan(latitude), NULL, latitude::VARCHAR), if(isnan(longitude), NULL, longitude::VARCHAR), category
FROM review_listings
UNION ALL
SELECT 'chains', 'chain_stores', [0, 0, row_seq], row_seq, company_id, name, address, NULL, city, state,
    zip, phone, latitude, longitude, industry_name
FROM chain_stores
UNION ALL
SELECT 'care', 'assisted_living', [0, 0, row_seq], row_seq, facility_id, assisted_living_facility_name, address, NULL,
    city, state, zip, phone, latitude, longitude, category
FROM assisted_living
UNION ALL
SELECT 'care', 'nursing_homes', [1, 0, row_seq], row_seq, facility_id, skilled_nursing_facility, address, NULL,
    city, state, zip, phone, latitude, longitude, category
FROM nursing_homes
UNION ALL
SELECT 'care', 'hospitals', [2, 0, row_seq], row_seq, facility_id, hospital_name, address, NULL,
    city, state, zip, phone, latitude, longitude, category
FROM hospitals
UNION ALL
SELECT 'hotels', 'hotels', [0, 0, row_seq], row_seq, hotel_number, hotel_name, address, NULL,
    city, state, zip, telephone, latitude, longitude, NULL
FROM hotels
UNION ALL
SELECT 'hotels', 'managed_hotels', [1, file_no, row_seq], row_seq, hotel_number, hotel_name, address, NULL,
    city, state, zip, management_phone, latitude, longitude, NULL
FROM managed_hotels
