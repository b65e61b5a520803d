SELECT client_id, count(*) AS transaction_count
FROM txns
WHERE client_id IS NOT NULL AND mcc IS NOT NULL
GROUP BY client_id
HAVING transaction_count >= 10
