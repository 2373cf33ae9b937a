-- The good data lines of the files that are not refused, in the listed states.
WITH good AS (
    SELECT *, list_transform(cells, lambda cell: if(cell IN ('', 'N/A', 'NULL'), NULL, cell)) AS given
    FROM csv_lines JOIN csv_files USING (layout, file_id)
    WHERE NOT is_header AND NOT refused AND len(cells) <= len(headings)
), aligned AS (
    SELECT file_id, line_id, layout, source,
        given[list_position(headings, id_column)] AS source_id,
        given[list_position(headings, name_column)] AS name,
        given[list_position(headings, 'address')] AS address,
        given[list_position(headings, 'city')] AS city,
        given[list_position(headings, 'state')] AS state,
        given[list_position(headings, 'zip')] AS zip,
        given[list_position(headings, phone_column)] AS phone,
        given[list_position(headings, 'latitude')] AS latitude,
        given[list_position(headings, 'longitude')] AS longitude,
        given[list_position(headings, category_column)] AS category
    FROM good
)
SELECT * FROM aligned WHERE state IN (SELECT state FROM list_states)
