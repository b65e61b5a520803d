SELECT
    'city' AS scope,
    count(DISTINCT city) AS place_count,
    count(DISTINCT code) AS category_count,
    count(*) AS transaction_count
FROM txns
UNION ALL
SELECT 'state', count(DISTINCT location), count(DISTINCT mcc), count(*)
FROM txns WHERE mcc IS NOT NULL AND is_domestic
UNION ALL
SELECT 'country', count(DISTINCT location), count(DISTINCT mcc), count(*)
FROM txns WHERE mcc IS NOT NULL AND NOT is_domestic
