-- By brute force: every subset of up to four codes of every basket.
WITH members AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, month_start) AS basket, mcc
    FROM txns
    WHERE client_id IS NOT NULL AND txn_time IS NOT NULL AND mcc IS NOT NULL
),
twos AS (
    SELECT basket, smaller.mcc || ' | ' || members.mcc AS codes, members.mcc, 2 AS set_size
    FROM members AS smaller JOIN members USING (basket) WHERE members.mcc > smaller.mcc
),
threes AS (
    SELECT basket, codes || ' | ' || members.mcc AS codes, members.mcc, 3 AS set_size
    FROM twos JOIN members USING (basket) WHERE members.mcc > twos.mcc
),
fours AS (
    SELECT basket, codes || ' | ' || members.mcc AS codes, members.mcc, 4 AS set_size
    FROM threes JOIN members USING (basket) WHERE members.mcc > threes.mcc
)
SELECT codes, set_size, count(*) AS basket_count, count(*) / (SELECT max(basket) FROM members) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes, set_size
HAVING 100 * count(*) >= (SELECT max(basket) FROM members)
