SELECT DISTINCT txn_id, location, raw.txn_time, raw.amount, raw.mcc
FROM (SELECT DISTINCT txn_id, location FROM txns WHERE location IS NOT NULL)
JOIN card_transactions AS raw USING (txn_id)
