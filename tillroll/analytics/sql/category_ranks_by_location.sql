SELECT
    location,
    is_domestic,
    mcc,
    coalesce(any_value(description), 'MCC-' || mcc) AS description,
    count(*) AS transaction_count,
    CAST(sum(count(*)) OVER (PARTITION BY location) AS BIGINT) AS location_total,
    CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, mcc) AS INTEGER) AS category_rank
FROM txns LEFT JOIN mcc_dim USING (mcc)
WHERE location IS NOT NULL AND mcc IS NOT NULL
GROUP BY location, is_domestic, mcc
