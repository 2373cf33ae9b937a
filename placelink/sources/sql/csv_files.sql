-- Each file with its layout's columns, its header and the required columns that the header lacks.
WITH layouts(layout, source, id_column, name_column, phone_column, category_column, spare_column) AS (
    VALUES
        ('chain_stores', 'chains', 'company_id', 'name', 'phone', 'industry_name', NULL),
        ('assisted_living', 'care', 'facility_id', 'assisted_living_facility_name', 'phone', 'category', 'address_2'),
        ('nursing_homes', 'care', 'facility_id', 'skilled_nursing_facility', 'phone', 'category', 'address_2'),
        ('hospitals', 'care', 'facility_id', 'hospital_name', 'phone', 'category', 'address_2'),
        ('hotels', 'hotels', 'hotel_number', 'hotel_name', 'telephone', NULL, NULL),
        ('managed_hotels', 'hotels', 'hotel_number', 'hotel_name', 'management_phone', NULL, NULL)
), headers AS (
    SELECT layout, file_id, list_transform(cells, lambda cell: replace(lower(cell), ' ', '_')) AS headings
    FROM csv_lines WHERE is_header
)
SELECT *,
    list_sort(list_filter(
        [id_column, name_column, phone_column, category_column, spare_column]
            || ['address', 'city', 'state', 'zip', 'latitude', 'longitude'],
        lambda needed: source IS NOT NULL AND needed IS NOT NULL AND NOT list_contains(coalesce(headings, []), needed)
    )) AS missing_columns,
    source IS NULL OR len(missing_columns) > 0 AS refused
FROM (SELECT DISTINCT layout, file_id FROM feed_lines)
LEFT JOIN layouts USING (layout)
LEFT JOIN headers USING (layout, file_id)
