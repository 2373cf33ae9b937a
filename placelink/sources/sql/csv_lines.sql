-- The non-empty lines with their unquoted fields, which are null where the quoting is wrong.
SELECT layout, file_id, line_id,
    line_id = min(line_id) OVER (PARTITION BY layout, file_id) AS is_header,
    CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    ) END AS cells
FROM feed_lines
WHERE line <> ''
