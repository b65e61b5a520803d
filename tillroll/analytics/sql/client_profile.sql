SELECT
    client_id,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount,
    CAST(CAST(sum(cents) // count(*) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount,
    count(DISTINCT nullif(city, '')) AS city_count,
    count(DISTINCT mcc) AS category_count,
    first(mcc ORDER BY uses DESC, mcc) FILTER (mcc IS NOT NULL) AS top_mcc,
    max(txn_time) AS last_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY client_id, mcc) AS uses
    FROM txns
    WHERE client_id IS NOT NULL AND cents IS NOT NULL
)
GROUP BY client_id
