WITH monthly AS (
    SELECT
        city,
        month_start,
        count(*) AS transaction_count,
        sum(dollars) AS total_amount,
        CAST(CAST(sum(cents) // count(*) AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(38, 2)) AS average_amount
    FROM txns
    WHERE txn_time IS NOT NULL AND cents IS NOT NULL
    GROUP BY city, month_start
)
SELECT this.*, this.total_amount - earlier.total_amount AS amount_change
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.city = this.city AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
