WITH codes AS (
    SELECT location, code, CAST(year(txn_time) AS INTEGER) AS txn_year, count(*) AS n, sum(cents) AS total
    FROM txns
    WHERE txn_time IS NOT NULL AND location IS NOT NULL AND cents IS NOT NULL
    GROUP BY ALL
),
tickets AS (
    SELECT location, txn_year, sum(sign(gain) * ((2 * abs(gain) + n) // (2 * n))) AS ticket
    FROM (
        SELECT cur.location, cur.txn_year, prev.n, cur.total * prev.n - prev.total * cur.n AS gain
        FROM codes AS cur
        JOIN codes AS prev
            ON prev.location = cur.location AND prev.code = cur.code AND prev.txn_year = cur.txn_year - 1
    )
    GROUP BY ALL
),
years AS (
    SELECT location, txn_year, sum(n) AS n, sum(total) AS total FROM codes GROUP BY ALL
),
effects AS (
    SELECT
        cur.location,
        cur.txn_year,
        cur.total,
        prev.total AS previous,
        (cur.n - prev.n) * prev.total AS gain,
        sign(gain) * ((2 * abs(gain) + prev.n) // (2 * prev.n)) AS volume,
        coalesce(ticket, 0) AS ticket
    FROM years AS cur
    JOIN years AS prev ON prev.location = cur.location AND prev.txn_year = cur.txn_year - 1
    LEFT JOIN tickets ON tickets.location = cur.location AND tickets.txn_year = cur.txn_year
)
SELECT
    location,
    txn_year,
    CAST(CAST(previous AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(38, 2)) AS previous_amount,
    CAST(CAST(total AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(38, 2)) AS total_amount,
    CAST(CAST(volume AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(38, 2)) AS volume_effect,
    CAST(CAST(total - previous - volume - ticket AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(38, 2)) AS mix_effect,
    CAST(CAST(ticket AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(38, 2)) AS ticket_effect
FROM effects
