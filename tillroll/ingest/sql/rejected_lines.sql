SELECT
    file_name,
    line_no,
    CASE
        WHEN is_blank THEN 'blank'
        WHEN width < 11 THEN 'short'
        WHEN cents IS NULL THEN 'bad_amount'
        WHEN strict_dollars IS NULL THEN 'loose_amount'
    END AS reason,
    CAST(width AS INTEGER) AS field_count,
    line_text
FROM csv_lines
WHERE reason IS NOT NULL
