SELECT
    city,
    CAST(row_number() OVER (PARTITION BY city ORDER BY sum(dollars) DESC, client_id) AS INTEGER) AS spend_rank,
    client_id,
    sum(dollars) AS total_amount,
    sum(sum(dollars)) OVER (PARTITION BY city) AS city_amount,
    count(*) OVER (PARTITION BY city) AS client_count
FROM txns
WHERE client_id IS NOT NULL AND cents IS NOT NULL
GROUP BY city, client_id
QUALIFY spend_rank <= 3
