SELECT client_id, count(*) AS transaction_count, sum(dollars) AS total_amount
FROM txns
WHERE cents IS NOT NULL
GROUP BY client_id
