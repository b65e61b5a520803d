SELECT txn_date, transaction_type, count(*) AS transaction_count
FROM txns
WHERE txn_time IS NOT NULL
GROUP BY ALL
