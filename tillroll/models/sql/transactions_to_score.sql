SELECT DISTINCT txn_id, is_fraud
FROM txns LEFT JOIN fraud_labels USING (txn_id)
WHERE txn_time >= '2024-07-01'
