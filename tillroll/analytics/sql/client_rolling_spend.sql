SELECT
    client_id,
    txn_date,
    sum(dollars) AS day_amount,
    sum(sum(dollars)) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING) AS trailing_amount,
    sum(sum(dollars)) OVER by_day AS running_amount
FROM txns
WHERE client_id IS NOT NULL AND txn_time IS NOT NULL AND cents IS NOT NULL
GROUP BY client_id, txn_date
WINDOW by_day AS (PARTITION BY client_id ORDER BY txn_date)
