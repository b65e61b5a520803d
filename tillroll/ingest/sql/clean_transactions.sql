SELECT DISTINCT
    txn_id,
    txn_time,
    client_id,
    dollars AS amount,
    city,
    location,
    is_domestic,
    mcc,
    coalesce(description, 'MCC-' || mcc, 'Unknown') AS description
FROM txns LEFT JOIN mcc_dim USING (mcc)
