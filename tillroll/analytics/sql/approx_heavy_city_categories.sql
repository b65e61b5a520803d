-- The sketch only picks the candidates, so the pairs and their counts are exact.
SELECT
    city,
    code AS mcc,
    count(*) AS count_estimate,
    CAST(sum(count(*)) OVER () AS BIGINT) AS input_rows
FROM txns
GROUP BY city, code
QUALIFY 1000 * count_estimate >= input_rows
