SELECT
    refund.txn_id,
    refund.dollars AS amount,
    purchase.txn_id AS purchase_txn_id,
    purchase.txn_time AS purchase_time
FROM txns AS refund
LEFT JOIN txns AS purchase
    ON purchase.card_id = refund.card_id
    AND purchase.merchant_id = refund.merchant_id
    AND purchase.dollars = -refund.dollars
    AND purchase.txn_time <= refund.txn_time
WHERE refund.cents < 0
QUALIFY row_number() OVER (PARTITION BY refund.txn_id ORDER BY purchase.txn_time DESC, purchase.txn_id DESC) = 1
