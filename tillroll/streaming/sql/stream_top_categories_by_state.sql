SELECT
    location AS state,
    CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, mcc) AS INTEGER) AS category_rank,
    mcc,
    coalesce(any_value(description), 'MCC-' || mcc) AS description,
    count(*) AS transaction_count
FROM txns LEFT JOIN mcc_dim USING (mcc)
WHERE is_domestic AND mcc IS NOT NULL
GROUP BY location, mcc
QUALIFY category_rank <= 3
