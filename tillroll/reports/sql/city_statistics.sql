SELECT
    city,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount,
    CAST(CAST(sum(cents) // count(*) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount
FROM csv_lines
WHERE width >= 8 AND cents IS NOT NULL
GROUP BY city
