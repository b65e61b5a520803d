SELECT
    upper(regexp_replace(coalesce(merchant_city, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount
FROM corrected JOIN amount_readings USING (amount)
WHERE cents IS NOT NULL
GROUP BY city
