SELECT
    city,
    code AS mcc,
    count(*) AS transaction_count,
    CAST(sum(count(*)) OVER (PARTITION BY city) AS BIGINT) AS city_total,
    CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, code) AS INTEGER) AS category_rank,
    code || ':' || count(*) AS category_text
FROM txns
GROUP BY city, code
