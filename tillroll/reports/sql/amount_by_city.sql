SELECT fields[8] AS merchant_city, CAST(sum(strict_dollars) AS DECIMAL(38, 2)) AS total_amount
FROM csv_lines
WHERE width >= 8 AND strict_dollars IS NOT NULL
GROUP BY ALL
