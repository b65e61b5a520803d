WITH first_frauds AS (
    SELECT card_id, min(txn_time) AS first_fraud
    FROM txns JOIN fraud_labels USING (txn_id)
    WHERE is_fraud = 1
    GROUP BY ALL
),
visits AS (
    SELECT
        merchant_id,
        month_start,
        card_id,
        CASE WHEN epoch_us(first_fraud) - epoch_us(txn_time) <= 720 * 3600000000 THEN card_id END AS suspect
    FROM txns LEFT JOIN first_frauds USING (card_id)
    WHERE card_id IS NOT NULL AND txn_time IS NOT NULL AND merchant_id IS NOT NULL
        AND (first_fraud IS NULL OR txn_time < first_fraud)
),
months AS (
    SELECT month_start, count(DISTINCT suspect) / count(DISTINCT card_id) AS usual
    FROM visits
    GROUP BY month_start
)
SELECT
    merchant_id,
    month_start,
    count(DISTINCT card_id) AS card_count,
    count(DISTINCT suspect) AS fraud_card_count,
    fraud_card_count / card_count / usual AS lift
FROM visits JOIN months USING (month_start)
GROUP BY merchant_id, month_start, usual
HAVING fraud_card_count > 0
