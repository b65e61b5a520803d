WITH by_city AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY code, place, city) >= 10 AS in_city
    FROM (SELECT DISTINCT txn_id, client_id, code, place, city, dollars FROM txns)
    WHERE client_id IS NOT NULL AND dollars IS NOT NULL
),
by_place AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY code, place) >= 10 AS in_place
    FROM by_city WHERE NOT in_city
),
by_code AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY code) >= 10 AS in_code
    FROM by_place WHERE NOT in_place
),
placed (depth, mcc, location, city, client_id, dollars) AS (
    SELECT 3, code, place, city, client_id, dollars FROM by_city WHERE in_city
    UNION ALL SELECT 2, code, place, NULL, client_id, dollars FROM by_place WHERE in_place
    UNION ALL SELECT 1, code, NULL, NULL, client_id, dollars FROM by_code WHERE in_code
    UNION ALL SELECT 0, NULL, NULL, NULL, client_id, dollars FROM by_code WHERE NOT in_code
)
SELECT
    depth,
    mcc,
    location,
    city,
    count(DISTINCT client_id) AS client_count,
    count(*) AS transaction_count,
    CAST(sum(dollars) AS DECIMAL(38, 2)) AS total_amount
FROM placed
GROUP BY ALL
HAVING client_count >= 10
