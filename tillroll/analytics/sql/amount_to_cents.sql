SELECT amount, count(*) AS row_count, cents, strict_dollars IS NOT NULL AS strict_ok
FROM txns
GROUP BY ALL
