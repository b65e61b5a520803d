WITH once AS (
    SELECT DISTINCT txn_id, city, location FROM txns
),
verdicts AS (
    SELECT city, location AS filled_location, count(*) AS agreeing, sum(count(*)) OVER (PARTITION BY city) AS witnesses
    FROM once
    WHERE location IS NOT NULL AND city NOT IN ('', 'ONLINE')
    GROUP BY city, location
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, location) = 1
)
SELECT
    txn_id,
    city,
    filled_location,
    CAST(coalesce(witnesses, 0) AS BIGINT) AS witness_count,
    coalesce(agreeing, 0) AS agreeing_count
FROM once LEFT JOIN verdicts USING (city)
WHERE location IS NULL
