SELECT
    CAST(3 - grouping(scope) - grouping(location) - grouping(city) AS INTEGER) AS depth,
    scope,
    location,
    city,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount,
    count(DISTINCT client_id) AS client_count
FROM (
    SELECT
        * REPLACE (coalesce(location, '') AS location),
        CASE is_domestic WHEN true THEN 'domestic' WHEN false THEN 'international' ELSE 'unknown' END AS scope
    FROM txns
    WHERE cents IS NOT NULL
)
GROUP BY ROLLUP (scope, location, city)
HAVING count(*) > 0
