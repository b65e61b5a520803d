WITH RECURSIVE visits AS (
    SELECT DISTINCT txn_id, card_id, txn_time, city
    FROM txns
    WHERE card_id IS NOT NULL AND txn_time IS NOT NULL AND city NOT IN ('', 'ONLINE')
),
moves AS MATERIALIZED (
    SELECT lag(city) OVER (PARTITION BY card_id ORDER BY txn_time, txn_id) AS origin, city AS destination
    FROM visits
    QUALIFY origin <> destination
),
cities AS MATERIALIZED (
    SELECT city, count(*) FILTER (arrives) AS arrivals, count(*) FILTER (NOT arrives) AS departures,
        count(*) OVER () AS n
    FROM (SELECT unnest([origin, destination]) AS city, unnest([false, true]) AS arrives FROM moves)
    GROUP BY city
),
ranks (step, city, departures, score) AS (
    SELECT 0, city, departures, 1 / n FROM cities
    UNION ALL
    SELECT step + 1, city, departures, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM cities
    LEFT JOIN (
        SELECT destination AS city, sum(score / departures) AS received
        FROM ranks JOIN moves ON origin = ranks.city
        GROUP BY destination
    ) USING (city),
    (SELECT step, coalesce(sum(score) FILTER (departures = 0), 0) AS stranded FROM ranks GROUP BY step)
    WHERE step < 20
)
SELECT city, arrivals, score FROM ranks JOIN cities USING (city) WHERE step = 20
