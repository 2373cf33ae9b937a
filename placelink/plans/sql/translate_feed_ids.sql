SELECT a.state, a.source AS from_source, a.source_id AS from_id, b.source AS to_source, b.source_id AS to_id,
    a.anchor_id, least(a.probability, b.probability) AS probability
FROM link_two_passes a
JOIN link_two_passes b ON a.state = b.state AND a.anchor_id = b.anchor_id AND a.source <> b.source
