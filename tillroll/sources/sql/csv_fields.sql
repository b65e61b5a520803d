-- Every export line with its header and its unquoted fields, which count from 1 here.
SELECT
    line.*,
    line.line_text IS NOT DISTINCT FROM header.line_text AS is_header,
    regexp_full_match(line.line_text, '[\x00-\x20]*') AS is_blank,
    list_transform(
        regexp_extract_all(',' || line.line_text, ',(?:"[^"]*(?:"|$)|[^,"])*'),
        lambda field: replace(field[2:], '"', '')
    ) AS fields
FROM transaction_lines AS line
LEFT JOIN transaction_lines AS header ON header.file_name = line.file_name AND header.line_no = 1
