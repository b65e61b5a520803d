WITH totals AS (
    SELECT client_id, sum(dollars) AS total_amount
    FROM txns
    WHERE client_id IS NOT NULL AND cents IS NOT NULL
    GROUP BY client_id
)
SELECT
    *,
    row_number() OVER by_spend AS spend_rank,
    CAST((spend_rank - 1) * 10 // count(*) OVER () + 1 AS INTEGER) AS decile,
    sum(total_amount) OVER by_spend AS cumulative_amount,
    CASE WHEN sum(total_amount) OVER () > 0
        THEN CAST(cumulative_amount AS DOUBLE) / CAST(sum(total_amount) OVER () AS DOUBLE)
    END AS cumulative_share
FROM totals
WINDOW by_spend AS (ORDER BY total_amount DESC, client_id)
