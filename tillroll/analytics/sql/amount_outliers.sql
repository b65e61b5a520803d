WITH purchases AS (
    SELECT DISTINCT txn_id, client_id, mcc, dollars AS amount FROM txns WHERE mcc IS NOT NULL AND cents > 0
),
fences AS (
    SELECT
        mcc,
        list(CAST(amount AS DECIMAL(30, 2)) ORDER BY amount) AS amounts,
        amounts[(count(*) + 3) // 4] AS q1,
        amounts[(3 * count(*) + 3) // 4] AS q3,
        CAST(q3 + 3 * (q3 - q1) AS DECIMAL(38, 2)) AS upper_fence
    FROM purchases
    GROUP BY mcc
)
SELECT purchases.*, upper_fence FROM purchases JOIN fences USING (mcc) WHERE amount > upper_fence
