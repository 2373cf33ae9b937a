-- Each external record (e) with each anchor (a) of its state and zip.
SELECT e.state, e.source, e.source_id, a.source_id AS anchor_id, e, a
FROM pool_external_feeds e
JOIN standardize_anchor a ON e.state = a.state AND e.zip = a.zip
