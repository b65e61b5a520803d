SELECT
    city,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount,
    CAST(CAST(sum(cents) // count(*) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount,
    CASE count(*) FILTER (posted_at < TIMESTAMP '2024-12-01')
        WHEN 0 THEN 'inserted'
        WHEN count(*) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_state
FROM txns
WHERE cents IS NOT NULL
GROUP BY city
