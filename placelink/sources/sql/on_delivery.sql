-- Another query's result with the six file tables replaced by the delivered files.
WITH delivered AS (
    SELECT *, line_id AS row_seq, file_id AS file_no,
        source_id AS company_id, source_id AS facility_id, source_id AS hotel_number,
        name AS assisted_living_facility_name, name AS skilled_nursing_facility, name AS hospital_name,
        name AS hotel_name, phone AS telephone, phone AS management_phone, category AS industry_name
    FROM csv_rows
),
chain_stores AS (SELECT * FROM delivered WHERE layout = 'chain_stores'),
assisted_living AS (SELECT * FROM delivered WHERE layout = 'assisted_living'),
nursing_homes AS (SELECT * FROM delivered WHERE layout = 'nursing_homes'),
hospitals AS (SELECT * FROM delivered WHERE layout = 'hospitals'),
hotels AS (SELECT * FROM delivered WHERE layout = 'hotels'),
managed_hotels AS (SELECT * FROM delivered WHERE layout = 'managed_hotels')
SELECT * FROM ${$query}
