WITH cells AS (
    SELECT unnest(header.fields) AS column_name, unnest(line.trimmed) AS cell
    FROM csv_lines AS line
    JOIN csv_fields AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.width = len(header.fields)
),
counts AS (
    SELECT
        column_name,
        count(*) FILTER (cell <> '') AS value_count,
        count(*) FILTER (cell = '') AS empty_count,
        count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{1,18}')) AS integer_count,
        count(*) FILTER (
            regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        ) AS number_count,
        count(*) FILTER (
            length(cell) = 19 AND cell >= '0001'
            AND strftime(TRY_CAST(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell
        ) AS timestamp_count
    FROM cells
    GROUP BY column_name
)
SELECT
    column_name,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN integer_count THEN 'bigint'
        WHEN number_count THEN 'double'
        WHEN timestamp_count THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    * EXCLUDE (column_name)
FROM counts
