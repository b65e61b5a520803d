WITH cells AS (
    SELECT
        unnest(['amount', 'use_chip', 'merchant_city', 'merchant_state', 'mcc']) AS column_name,
        unnest([amount, use_chip, merchant_city, merchant_state, mcc]) AS cell,
        txn_id
    FROM card_transactions
),
examined AS (
    SELECT *, regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare FROM cells
)
SELECT
    column_name,
    count(txn_id) AS row_count,
    count(txn_id) - count(cell) AS null_count,
    count(*) FILTER (bare = '') AS blank_count,
    count(*) FILTER (upper(bare) IN ('NULL', 'N/A')) AS placeholder_count,
    count(*) FILTER (bare <> '' AND bare <> cell) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    count(DISTINCT upper(bare)) AS normalised_count,
    CAST(max(length(cell)) AS INTEGER) AS max_length
FROM unnest(['amount', 'use_chip', 'merchant_city', 'merchant_state', 'mcc']) AS wanted (column_name)
LEFT JOIN examined USING (column_name)
GROUP BY column_name
