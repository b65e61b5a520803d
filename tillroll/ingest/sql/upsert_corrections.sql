SELECT txn_id, txn_time, client_id, amount, use_chip, merchant_city, merchant_state, mcc, origin
FROM corrected
