WITH ranked AS (
    SELECT
        place AS country,
        code,
        count(*) AS uses,
        row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, code) AS position
    FROM csv_lines
    WHERE code NOT IN ('', 'NULL', 'N/A')
        AND place NOT IN ('', 'NULL', 'N/A')
        AND place NOT IN (SELECT state_code FROM us_states)
    GROUP BY place, code
)
SELECT
    country,
    string_agg(
        format('Top-{}: {} ({}) {}', position, code, coalesce(description, 'MCC-' || code), uses),
        ' | ' ORDER BY position
    ) FILTER (position <= 3) AS categories,
    CAST(sum(uses) AS BIGINT) AS transaction_count
FROM ranked LEFT JOIN mcc_dim ON mcc = code
GROUP BY country
