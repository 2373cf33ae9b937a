WITH seekers AS MATERIALIZED (
    SELECT * FROM located_records SEMI JOIN new_prospects USING (state, source, source_id)
), near AS MATERIALIZED (
    SELECT state, p.source, p.source_id, a.source_id AS anchor_id,
        ${text_similarity a=p.name b=a.name} AS name_sim, ${distance a=p b=a} AS distance_m
    FROM seekers p JOIN located_records a USING (state)
    WHERE a.source = 'anchor' AND distance_m <= 100
)
SELECT * FROM near
WHERE name_sim > 0.8
QUALIFY row_number() OVER (
    PARTITION BY state, source, source_id ORDER BY name_sim DESC, round(distance_m, 3), anchor_id
) = 1
