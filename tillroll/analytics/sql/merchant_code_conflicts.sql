WITH codes AS (
    SELECT merchant_id, mcc, count(*) AS uses
    FROM txns
    WHERE merchant_id IS NOT NULL AND mcc IS NOT NULL
    GROUP BY ALL
)
SELECT
    merchant_id,
    count(*) AS code_count,
    CAST(sum(uses) AS BIGINT) AS transaction_count,
    first(mcc ORDER BY uses DESC, mcc) AS main_mcc,
    CAST(sum(uses) - max(uses) AS BIGINT) AS other_count
FROM codes
GROUP BY merchant_id
HAVING code_count > 1
