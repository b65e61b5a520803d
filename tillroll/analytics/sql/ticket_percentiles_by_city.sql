SELECT
    city,
    n AS transaction_count,
    amounts[1] AS min_amount,
    amounts[(50 * n + 99) // 100] AS p50,
    amounts[(90 * n + 99) // 100] AS p90,
    amounts[(99 * n + 99) // 100] AS p99,
    amounts[n] AS max_amount
FROM (
    SELECT city, count(*) AS n, list(dollars ORDER BY dollars) AS amounts
    FROM txns
    WHERE cents > 0
    GROUP BY city
)
