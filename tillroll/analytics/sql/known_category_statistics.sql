SELECT
    mcc_dim.mcc,
    description,
    count(cents) AS transaction_count,
    coalesce(sum(dollars), 0) AS total_amount,
    CAST(CAST(coalesce(sum(cents) // count(cents), 0) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount
FROM mcc_dim LEFT JOIN txns ON code = mcc_dim.mcc AND code <> ''
GROUP BY mcc_dim.mcc, description
