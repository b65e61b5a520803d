WITH days AS (
    SELECT location AS state, DATE '2024-12-04' + CAST(unnest(range(28)) AS INTEGER) AS txn_date
    FROM txns
    WHERE is_domestic AND txn_time < '2024-12-04'
    GROUP BY location
)
SELECT state, days.txn_date, count(txn_id) AS actual_count
FROM days LEFT JOIN txns ON location = state AND txns.txn_date = days.txn_date
GROUP BY ALL
