SELECT pass_no::INTEGER AS pass_no, threshold_pct::INTEGER AS threshold_pct,
    count(*) FILTER (probability > threshold_pct / 100 AND is_match) AS tp,
    count(*) FILTER (probability > threshold_pct / 100 AND NOT is_match) AS fp,
    count(*) FILTER (probability <= threshold_pct / 100 AND is_match) AS fn,
    count(*) FILTER (probability <= threshold_pct / 100 AND NOT is_match) AS tn,
    tp / nullif(tp + fp, 0) AS match_precision,
    tp / nullif(tp + fn, 0) AS match_recall,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM (SELECT * FROM range(1, 3) passes(pass_no), range(5, 100, 5) thresholds(threshold_pct))
LEFT JOIN scored_examples USING (pass_no)
GROUP BY 1, 2
