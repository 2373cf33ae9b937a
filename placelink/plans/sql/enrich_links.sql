SELECT l.*,
    row_number() OVER (
        PARTITION BY l.state, pass_no
        ORDER BY probability DESC, list_position(['reviews', 'chains', 'care', 'hotels'], l.source), l.source_id
    ) AS link_rank,
    e.zip, e.name, e.address, e.city, e.phone, e.category,
    a.name AS anchor_name, a.address AS anchor_address, a.city AS anchor_city,
    a.phone AS anchor_phone, a.category AS anchor_category
FROM link_two_passes l
JOIN pool_external_feeds e USING (state, source, source_id)
JOIN standardize_anchor a ON a.state = l.state AND a.source_id = l.anchor_id
