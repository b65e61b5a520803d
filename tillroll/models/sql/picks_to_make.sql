WITH used AS (
    SELECT DISTINCT client_id, code
    FROM txns
    WHERE client_id IS NOT NULL AND txn_time < '2024-07-01' AND code IN (SELECT mcc FROM mcc_dim)
)
SELECT
    client_id,
    unnest(generate_series(1, least(3, (SELECT count(DISTINCT code) FROM used) - count(*)))) AS pick_rank
FROM used
GROUP BY client_id
