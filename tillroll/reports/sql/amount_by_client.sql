SELECT fields[3] AS client_id, CAST(sum(strict_dollars) AS DECIMAL(38, 2)) AS total_amount
FROM csv_lines
WHERE strict_dollars IS NOT NULL
GROUP BY ALL
