SELECT source, source_id, count(*) AS row_count,
    count(DISTINCT state) AS state_count, count(DISTINCT name) AS name_count,
    count(DISTINCT address) AS address_count, count(DISTINCT zip) AS zip_count
FROM raw_rows
WHERE source_id IS NOT NULL
GROUP BY ALL
HAVING greatest(state_count, name_count, address_count, zip_count) > 1
