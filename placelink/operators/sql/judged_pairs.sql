-- The latest definite verdict on each pair of existing records e and a.
WITH latest AS (
    SELECT state, source, source_id, anchor_id, arg_max(is_match, label_id) AS is_match, max(label_id) AS label_id
    FROM pair_labels WHERE is_match IS NOT NULL GROUP BY ALL
)
SELECT latest.*, e, a
FROM latest
JOIN pool_external_feeds e ON e.state = latest.state AND e.source = latest.source AND e.source_id = latest.source_id
JOIN standardize_anchor a ON a.state = latest.state AND a.source_id = latest.anchor_id
