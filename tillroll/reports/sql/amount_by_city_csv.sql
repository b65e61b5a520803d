WITH positions AS (
    SELECT
        file_name,
        list_position(fields, 'amount') AS amount_at,
        list_position(fields, 'merchant_city') AS city_at
    FROM csv_fields
    WHERE line_no = 1 AND list_has_all(fields, ['amount', 'merchant_city'])
),
named AS (
    SELECT nullif(fields[city_at], '') AS merchant_city, nullif(fields[amount_at], '') AS amount
    FROM csv_fields JOIN positions USING (file_name)
    WHERE NOT is_header AND NOT is_blank
)
SELECT merchant_city, CAST(sum(strict_dollars) AS DECIMAL(38, 2)) AS total_amount
FROM named LEFT JOIN amount_readings USING (amount)
WHERE amount IS NULL OR strict_dollars IS NOT NULL
GROUP BY ALL
