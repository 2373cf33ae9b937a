WITH telling AS (
    SELECT *, count(*) OVER (PARTITION BY state, phone)::INTEGER AS candidates
    FROM standardize_anchor WHERE phone >= 1000000000 QUALIFY candidates <= 3
), paired AS (
    SELECT state, p.source, p.source_id, a.source_id AS anchor_id, phone,
        ${text_similarity a=p.name b=a.name} AS name_sim, candidates
    FROM new_prospects p JOIN telling a USING (state, phone)
)
SELECT * FROM paired
QUALIFY row_number() OVER (PARTITION BY state, source, source_id ORDER BY name_sim DESC, anchor_id) = 1
