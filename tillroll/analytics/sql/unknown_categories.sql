SELECT
    code AS mcc,
    if(code = '', 'Unknown', 'MCC-' || code) AS description,
    count(*) AS transaction_count,
    count(DISTINCT merchant_id) AS merchant_count,
    min(txn_time) AS first_seen,
    max(txn_time) AS last_seen
FROM txns
WHERE code = '' OR code NOT IN (SELECT mcc FROM mcc_dim)
GROUP BY code
