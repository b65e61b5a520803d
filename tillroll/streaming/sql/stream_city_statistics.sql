SELECT
    upper(regexp_replace(fields[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount,
    CAST(CAST(sum(cents) // count(*) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount
FROM csv_fields JOIN amount_readings ON amount = fields[5]
WHERE len(fields) >= 8 AND cents IS NOT NULL
GROUP BY city
