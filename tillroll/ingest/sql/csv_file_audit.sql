SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (is_header) AS header_lines,
    CAST(max(len(fields)) FILTER (line_no = 1) AS INTEGER) AS header_width,
    count(*) FILTER (is_blank AND NOT is_header) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) < 11) AS short_lines,
    count(*) FILTER (is_data AND contains(array_to_string(fields, ''), ',')) AS quoted_comma_lines,
    data_lines - count(DISTINCT line_text) FILTER (is_data) AS repeated_lines
FROM (SELECT *, NOT is_header AND NOT is_blank AS is_data FROM csv_fields)
GROUP BY file_name
