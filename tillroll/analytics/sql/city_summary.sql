SELECT
    count(DISTINCT city) AS city_count,
    count(*) AS transaction_count,
    coalesce(sum(dollars), 0) AS total_amount,
    CAST(CAST(sum(cents) * 10 // count(*) AS DECIMAL(20, 0)) * 0.001 AS DECIMAL(38, 2)) AS mean_ticket
FROM txns
WHERE cents IS NOT NULL
