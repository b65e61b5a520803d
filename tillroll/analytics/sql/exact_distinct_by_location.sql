SELECT
    location,
    count(*) AS transaction_count,
    count(DISTINCT client_id) AS client_count,
    count(DISTINCT merchant_id) AS merchant_count,
    count(DISTINCT mcc) AS category_count
FROM txns
WHERE location IS NOT NULL
GROUP BY location
