WITH chosen AS (
    SELECT state, source, source_id, arg_max(anchor_id, label_id) AS chosen_id
    FROM judged_pairs WHERE is_match GROUP BY ALL
), modelled AS (
    SELECT state, source, source_id, anchor_id AS model_anchor_id, is_match
    FROM link_two_passes LEFT JOIN judged_pairs USING (state, source, source_id, anchor_id)
), decided AS (
    SELECT *,
        CASE WHEN is_match THEN 'confirmed'
            WHEN chosen_id IS NOT NULL THEN 'manual'
            WHEN NOT is_match THEN 'rejected'
            ELSE 'model'
        END AS origin
    FROM modelled FULL JOIN chosen USING (state, source, source_id)
)
SELECT state, source, source_id,
    CASE origin WHEN 'manual' THEN chosen_id WHEN 'rejected' THEN NULL ELSE model_anchor_id END AS anchor_id,
    model_anchor_id, origin
FROM decided
