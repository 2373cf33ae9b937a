WITH complete AS (
    SELECT * FROM clean_records WHERE zip <> '' AND name <> '' AND address <> ''
), neighbours AS (
    SELECT a.state, a.source AS source_a, a.source_id AS id_a, b.source AS source_b, b.source_id AS id_b,
        ${text_similarity a=a.name b=b.name} AS name_sim,
        ${text_similarity a=a.address b=b.address} AS address_sim,
        a.name = b.name AS same_name, a.address = b.address AS same_address
    FROM complete a
    JOIN complete b ON a.state = b.state AND a.zip = b.zip AND (a.source = 'anchor') = (b.source = 'anchor')
    WHERE (a.source, a.source_id) < (b.source, b.source_id) AND (same_name OR same_address)
)
SELECT * EXCLUDE (same_name, same_address)
FROM neighbours
WHERE (same_address AND name_sim > 0.8) OR (same_name AND address_sim > 0.75)
