-- One row per transaction in force after all corrections.
WITH winners AS (
    SELECT * FROM transaction_corrections
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT *, 'original' AS origin
FROM card_transactions
WHERE txn_id NOT IN (SELECT txn_id FROM winners)
UNION ALL BY NAME
SELECT
    * EXCLUDE (change_id, changed_at, change_type),
    if(txn_id IN (SELECT txn_id FROM card_transactions), 'replaced', 'inserted') AS origin
FROM winners
WHERE change_type <> 'void'
