WITH spellings AS (
    SELECT city, CAST(sum(strict_dollars) AS DECIMAL(38, 2)) AS reported
    FROM csv_lines
    GROUP BY city, fields[8]
),
strict AS (
    SELECT city, coalesce(sum(reported), 0) AS strict_total FROM spellings GROUP BY city
)
SELECT
    city,
    count(*) AS line_count,
    count(*) FILTER (cents IS NULL) AS unreadable_lines,
    count(cents) FILTER (strict_dollars IS NULL) AS loose_lines,
    strict_total,
    coalesce(sum(dollars) FILTER (strict_dollars IS NULL), 0) AS loose_amount,
    coalesce(sum(dollars) FILTER (strict_dollars IS NOT NULL), 0) - strict_total AS rounding,
    coalesce(sum(dollars), 0) AS lenient_total
FROM csv_lines JOIN strict USING (city)
GROUP BY city, strict_total
