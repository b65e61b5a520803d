WITH uses AS (
    SELECT DISTINCT txn_id, card_id, txn_time, merchant_id
    FROM card_transactions
    WHERE card_id IS NOT NULL AND txn_time IS NOT NULL
),
marked AS (
    SELECT *, txn_time > lag(txn_time) OVER by_time + INTERVAL 10 MINUTES AS opens
    FROM uses
    WINDOW by_time AS (PARTITION BY card_id ORDER BY txn_time, txn_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY txn_time, txn_id) AS session
    FROM marked
)
SELECT
    card_id,
    min(txn_time) AS first_time,
    max(txn_time) AS last_time,
    count(*) AS transaction_count,
    count(DISTINCT merchant_id) AS merchant_count
FROM numbered
GROUP BY card_id, session
HAVING count(*) >= 3
