SELECT
    txn_id,
    count(*) AS copies,
    any_value(client_id) AS client_id,
    any_value(city) AS city,
    sum(dollars) - any_value(dollars) AS excess_amount
FROM txns
GROUP BY txn_id
HAVING copies > 1
