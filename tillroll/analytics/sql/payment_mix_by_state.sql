SELECT
    location AS state,
    month_start,
    transaction_type,
    count(*) AS transaction_count,
    count(*) / sum(count(*)) OVER (PARTITION BY location, month_start) AS share
FROM txns
WHERE txn_time IS NOT NULL AND is_domestic
GROUP BY location, month_start, transaction_type
