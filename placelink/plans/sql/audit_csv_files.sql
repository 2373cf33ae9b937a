SELECT f.layout, f.file_id,
    CASE WHEN refused THEN 'refused' WHEN count(l.line_id) = 0 THEN 'empty' ELSE 'ok' END AS status,
    missing_columns,
    count(l.line_id) AS data_lines,
    count(l.line_id) FILTER (NOT refused AND (cells IS NULL OR len(cells) > len(headings))) AS bad_lines,
    count(l.line_id) FILTER (NOT refused AND len(cells) < len(headings)) AS short_lines,
    count(kept.line_id) AS kept_lines
FROM csv_files f
LEFT JOIN csv_lines l ON l.layout = f.layout AND l.file_id = f.file_id AND NOT is_header
LEFT JOIN csv_rows kept ON kept.line_id = l.line_id
GROUP BY f.layout, f.file_id, refused, missing_columns
