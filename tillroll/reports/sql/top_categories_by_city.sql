WITH ranked AS (
    SELECT
        city,
        code,
        count(*) AS uses,
        row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, code) AS position
    FROM csv_lines
    WHERE width >= 11
    GROUP BY city, code
)
SELECT
    city,
    string_agg(
        format('Top-{}: {} ({}) {}', position, code, if(code = '', 'Unknown', coalesce(description, 'MCC-' || code)), uses),
        ' | ' ORDER BY position
    ) FILTER (position <= 3) AS categories,
    CAST(sum(uses) AS BIGINT) AS transaction_count
FROM ranked LEFT JOIN mcc_dim ON mcc = code
GROUP BY city
