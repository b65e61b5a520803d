WITH uses AS (
    SELECT DISTINCT txn_id, card_id, txn_time, location
    FROM txns
    WHERE card_id IS NOT NULL AND txn_time IS NOT NULL AND location IS NOT NULL AND city <> 'ONLINE'
)
SELECT
    later.txn_id,
    later.card_id,
    later.txn_time,
    later.location,
    count(*) AS clash_count,
    last(earlier.txn_id ORDER BY earlier.txn_time, earlier.txn_id) AS previous_txn_id,
    last(earlier.location ORDER BY earlier.txn_time, earlier.txn_id) AS previous_location
FROM uses AS later
JOIN uses AS earlier
    ON earlier.card_id = later.card_id
    AND earlier.location <> later.location
    AND earlier.txn_time BETWEEN later.txn_time - INTERVAL 60 MINUTE AND later.txn_time
    AND (earlier.txn_time < later.txn_time OR earlier.txn_id < later.txn_id)
GROUP BY ALL
