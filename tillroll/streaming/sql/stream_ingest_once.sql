SELECT DISTINCT
    txn_id,
    txn_time,
    client_id,
    amount,
    merchant_city,
    mcc,
    coalesce(posted_at > txn_time + INTERVAL 72 HOURS, false) AS is_late
FROM card_transactions
