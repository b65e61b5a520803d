-- By brute force over all pairs. DuckDB's levenshtein counts bytes, so edits are spelled out.
WITH RECURSIVE spellings AS (
    SELECT location, city, count(*) AS transaction_count
    FROM txns
    WHERE location IS NOT NULL AND city <> ''
    GROUP BY ALL
),
one_edit AS (
    SELECT location, longer.city AS a, shorter.city AS b
    FROM spellings AS longer JOIN spellings AS shorter USING (location)
    WHERE length(a) - length(b) IN (0, 1)
        AND list_bool_or(list_transform(
            range(1, length(a) + 1),
            lambda i: left(longer.city, i - 1) = left(shorter.city, i - 1)
                AND right(longer.city, length(longer.city) - i) = right(shorter.city, length(longer.city) - i)
        ))
),
links AS MATERIALIZED (
    SELECT location, a, b FROM one_edit UNION SELECT location, b, a FROM one_edit
),
reached (location, city, other) AS (
    SELECT location, city, city FROM spellings
    UNION
    SELECT reached.location, city, b
    FROM reached JOIN links ON links.location = reached.location AND a = other
)
SELECT
    own.location,
    own.city,
    own.transaction_count,
    first(mate.city ORDER BY mate.transaction_count DESC, mate.city) AS canonical_city,
    count(*) AS cluster_size
FROM spellings AS own
JOIN reached ON reached.location = own.location AND reached.city = own.city
JOIN spellings AS mate ON mate.location = own.location AND mate.city = reached.other
GROUP BY own.location, own.city, own.transaction_count
