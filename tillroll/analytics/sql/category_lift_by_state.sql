SELECT
    location AS state,
    mcc,
    coalesce(any_value(description), 'MCC-' || mcc) AS description,
    count(*) AS transaction_count,
    count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
    share / (sum(count(*)) OVER (PARTITION BY mcc) / sum(count(*)) OVER ()) AS lift
FROM txns LEFT JOIN mcc_dim USING (mcc)
WHERE is_domestic AND mcc IS NOT NULL
GROUP BY location, mcc
