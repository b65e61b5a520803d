SELECT DISTINCT txn_id, mcc AS actual_mcc
FROM txns
WHERE (mcc IS NOT NULL AND txn_time < '2024-07-01') IS NOT TRUE
