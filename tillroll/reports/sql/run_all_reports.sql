WITH named AS (
    SELECT
        nullif(line.fields[list_position(header.fields, 'merchant_city')], '') AS merchant_city,
        nullif(line.fields[list_position(header.fields, 'amount')], '') AS amount
    FROM csv_lines AS line
    JOIN csv_fields AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE NOT line.is_blank AND list_has_all(header.fields, ['amount', 'merchant_city'])
),
places AS (
    SELECT DISTINCT place, place IN (SELECT state_code FROM us_states) AS is_state
    FROM csv_lines
    WHERE code NOT IN ('', 'NULL', 'N/A') AND place NOT IN ('', 'NULL', 'N/A')
)
SELECT 'amount_by_client' AS report, count(DISTINCT fields[3]) AS row_count
FROM csv_lines WHERE strict_dollars IS NOT NULL
UNION ALL
SELECT 'amount_by_city', count(DISTINCT fields[8]) FROM csv_lines WHERE strict_dollars IS NOT NULL
UNION ALL
SELECT 'amount_by_city_csv', count(DISTINCT coalesce(merchant_city, ''))
FROM named LEFT JOIN amount_readings USING (amount)
WHERE amount IS NULL OR strict_dollars IS NOT NULL
UNION ALL
SELECT 'chip_usage_count', count(DISTINCT transaction_type)
FROM csv_lines JOIN chip_readings ON use_chip = fields[6]
UNION ALL
SELECT 'city_statistics', count(DISTINCT city) FROM csv_lines WHERE cents IS NOT NULL
UNION ALL
SELECT 'top_categories_by_city', count(DISTINCT city) FROM csv_lines WHERE width >= 11
UNION ALL
SELECT 'top_categories_by_state', count(*) FROM places WHERE is_state
UNION ALL
SELECT 'top_categories_by_country', count(*) FROM places WHERE NOT is_state
