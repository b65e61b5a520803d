-- A pass that removes nothing changes nothing, so all ten are run.
WITH RECURSIVE kept (pass, mcc, cents) AS (
    SELECT 0, mcc, CAST(cents AS HUGEINT) FROM txns WHERE mcc IS NOT NULL AND cents > 0
    UNION ALL
    SELECT pass + 1, mcc, cents
    FROM (
        SELECT *, count(*) OVER code AS n, sum(cents) OVER code AS total, sum(cents * cents) OVER code AS squares
        FROM kept
        WINDOW code AS (PARTITION BY mcc)
    )
    WHERE pass < 10 AND (n * cents - total) * (n * cents - total) <= 9 * (n * squares - total * total)
)
SELECT
    mcc,
    count(*) FILTER (pass = 10) AS kept_count,
    count(*) FILTER (pass = 0) - kept_count AS removed_count,
    avg(cents) FILTER (pass = 10) / 100 AS mean_amount
FROM kept
GROUP BY mcc
