SELECT location, window_start, count(*) AS transaction_count, sum(dollars) AS total_amount
FROM (SELECT *, txn_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM txns)
WHERE txn_time IS NOT NULL AND location IS NOT NULL AND cents IS NOT NULL
GROUP BY ALL
