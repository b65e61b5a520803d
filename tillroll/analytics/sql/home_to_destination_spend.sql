WITH used AS (
    SELECT * FROM txns WHERE client_id IS NOT NULL AND location IS NOT NULL AND cents IS NOT NULL
),
homes AS (
    SELECT client_id, location AS home
    FROM used
    GROUP BY client_id, location
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, location) = 1
)
SELECT
    home,
    location AS destination,
    NOT is_domestic AS is_international,
    count(DISTINCT client_id) AS client_count,
    count(*) AS transaction_count,
    sum(dollars) AS total_amount
FROM used JOIN homes USING (client_id)
GROUP BY ALL
