-- All rows of card_transactions with their amounts read and their keys normalised.
SELECT
    txn.* EXCLUDE (mcc),
    cents,
    dollars,
    strict_dollars,
    transaction_type,
    upper(regexp_replace(coalesce(merchant_city, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city,
    upper(regexp_replace(coalesce(merchant_state, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS place,
    regexp_replace(coalesce(txn.mcc, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code,
    CASE WHEN place NOT IN ('', 'NULL', 'N/A') THEN place END AS location,
    CASE WHEN code NOT IN ('', 'NULL', 'N/A') THEN code END AS mcc,
    CASE WHEN location IS NOT NULL THEN location IN (SELECT state_code FROM us_states) END AS is_domestic,
    CAST(txn_time AS DATE) AS txn_date,
    CAST(date_trunc('month', txn_time) AS DATE) AS month_start
FROM card_transactions AS txn
LEFT JOIN amount_readings USING (amount)
JOIN chip_readings ON chip_readings.use_chip IS NOT DISTINCT FROM txn.use_chip
