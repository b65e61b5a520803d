WITH spellings AS (
    SELECT city, merchant_city, count(*) AS uses FROM txns WHERE merchant_city IS NOT NULL GROUP BY ALL
)
SELECT
    city,
    count(*) AS spelling_count,
    CAST(sum(uses) AS BIGINT) AS transaction_count,
    first(merchant_city ORDER BY uses DESC, merchant_city) AS main_spelling,
    CAST(sum(uses) - max(uses) AS BIGINT) AS other_count
FROM spellings
GROUP BY city
HAVING spelling_count > 1
