SELECT
    client_id,
    CAST(row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, mcc) AS INTEGER) AS category_rank,
    mcc,
    coalesce(any_value(description), 'MCC-' || mcc) AS description,
    count(*) AS transaction_count,
    CAST(sum(count(*)) OVER (PARTITION BY client_id) AS BIGINT) AS client_total
FROM txns LEFT JOIN mcc_dim USING (mcc)
WHERE client_id IS NOT NULL AND mcc IS NOT NULL
GROUP BY client_id, mcc
QUALIFY category_rank <= 3
