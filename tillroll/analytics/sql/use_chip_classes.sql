SELECT use_chip, transaction_type, count(*) AS row_count
FROM txns
GROUP BY ALL
