SELECT
    CAST(row_number() OVER (ORDER BY sum(dollars) DESC, client_id) AS INTEGER) AS spend_rank,
    client_id,
    sum(dollars) AS total_amount,
    count(*) AS transaction_count
FROM txns
WHERE client_id IS NOT NULL AND cents IS NOT NULL
GROUP BY client_id
QUALIFY spend_rank <= 20
