WITH ranked AS (
    SELECT
        location AS state,
        month_start,
        CAST(row_number() OVER (
            PARTITION BY location, month_start ORDER BY count(*) DESC, mcc
        ) AS INTEGER) AS category_rank,
        mcc,
        count(*) AS transaction_count
    FROM txns
    WHERE txn_time IS NOT NULL AND is_domestic AND mcc IS NOT NULL
    GROUP BY location, month_start, mcc
)
SELECT this.*, earlier.category_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.state = this.state
    AND earlier.mcc = this.mcc
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.category_rank <= 3
