SELECT state, lead_source, lead_id, count(*) AS records, list_sort(list(DISTINCT source)) AS sources,
    arg_min(nullif(COLUMNS('^(name|address|city|zip)\z'), ''), (source, source_id)),
    arg_min(nullif(phone, 0), (source, source_id)) AS phone
FROM business_clusters JOIN clean_records USING (state, source, source_id)
WHERE cluster_anchors = 0
GROUP BY state, lead_source, lead_id
