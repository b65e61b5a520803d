SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, city) AS INTEGER) AS city_rank,
    city,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount,
    CAST(CAST(sum(cents) // count(*) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount,
    concat('Transações: ', transaction_count, ' | Total: $', total_amount, ' | Média: $', average_amount) AS stats_text
FROM txns
WHERE cents IS NOT NULL
GROUP BY city
QUALIFY city_rank <= 20
