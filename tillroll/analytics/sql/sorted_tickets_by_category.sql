SELECT mcc, list(dollars ORDER BY dollars) AS amounts
FROM txns
WHERE mcc IS NOT NULL AND cents > 0
GROUP BY mcc
