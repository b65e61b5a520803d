SELECT
    coalesce(location, 'UNKNOWN') AS location,
    count(*) AS row_count,
    coalesce(sum(dollars), 0) AS total_amount,
    count(DISTINCT nullif(merchant_city, '')) AS spelling_count,
    CAST(coalesce(sum(length(merchant_city)), 0) AS BIGINT) AS city_chars
FROM txns
GROUP BY 1
