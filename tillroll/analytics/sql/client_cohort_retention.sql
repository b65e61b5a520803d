WITH purchases AS (
    SELECT *, min(month_start) OVER (PARTITION BY client_id) AS cohort_month
    FROM (SELECT DISTINCT txn_id, client_id, month_start, dollars FROM txns)
    WHERE client_id IS NOT NULL AND month_start IS NOT NULL AND dollars > 0
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS month_offset,
    cohort_size,
    count(DISTINCT client_id) AS active_clients,
    count(DISTINCT client_id) / cohort_size AS retention,
    CAST(sum(dollars) AS DECIMAL(38, 2)) AS total_amount
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
