SELECT
    txn_date,
    count(*) FILTER (NOT is_late) AS transaction_count,
    coalesce(sum(dollars) FILTER (NOT is_late), 0) AS total_amount,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(dollars) FILTER (is_late), 0) AS late_amount
FROM (SELECT *, coalesce(CAST(posted_at AS DATE) - txn_date >= 4, false) AS is_late FROM txns)
WHERE txn_time IS NOT NULL AND cents IS NOT NULL
GROUP BY txn_date
