WITH versions AS (
    SELECT DISTINCT *, false AS is_void FROM card_transactions
    UNION ALL BY NAME
    SELECT DISTINCT *, change_type = 'void' AS is_void FROM transaction_corrections
)
SELECT
    txn_id,
    CAST(row_number() OVER in_order AS INTEGER) AS version_no,
    change_id,
    CASE
        WHEN change_id IS NULL THEN 'original'
        WHEN is_void THEN 'voided'
        WHEN lag(is_void, 1, true) OVER in_order THEN 'inserted'
        ELSE 'replaced'
    END AS action,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    lead(change_id) OVER in_order IS NULL AND NOT is_void AS is_current,
    if(is_void, NULL, txn_time) AS txn_time,
    if(is_void, NULL, client_id) AS client_id,
    if(is_void, NULL, amount) AS amount,
    if(is_void, NULL, merchant_city) AS merchant_city,
    if(is_void, NULL, mcc) AS mcc
FROM versions
WINDOW in_order AS (PARTITION BY txn_id ORDER BY changed_at NULLS FIRST, change_id)
