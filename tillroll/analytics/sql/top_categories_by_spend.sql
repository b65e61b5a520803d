SELECT
    location,
    CAST(row_number() OVER (PARTITION BY location ORDER BY sum(dollars) DESC, mcc) AS INTEGER) AS spend_rank,
    mcc,
    coalesce(any_value(description), 'MCC-' || mcc) AS description,
    sum(dollars) AS total_amount,
    CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, mcc) AS INTEGER) AS count_rank
FROM txns LEFT JOIN mcc_dim USING (mcc)
WHERE cents IS NOT NULL AND location IS NOT NULL AND mcc IS NOT NULL
GROUP BY location, mcc
QUALIFY spend_rank <= 3
