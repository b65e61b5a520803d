-- By brute force over all pairs, which only small tables allow.
WITH counts AS (
    SELECT city, mcc, CAST(count(*) AS DOUBLE) AS uses
    FROM txns
    WHERE city <> '' AND mcc IS NOT NULL
    GROUP BY city, mcc
    QUALIFY sum(count(*)) OVER (PARTITION BY city) >= 30
),
squares AS (
    SELECT city, sum(uses * uses) AS square FROM counts GROUP BY city
),
products AS (
    SELECT own.city, peer.city AS peer_city, sum(own.uses * peer.uses) AS product
    FROM counts AS own JOIN counts AS peer USING (mcc)
    GROUP BY ALL
),
cosines AS (
    SELECT own.city, peer.city AS peer_city, coalesce(product, 0) / sqrt(own.square * peer.square) AS similarity
    FROM squares AS own
    JOIN squares AS peer ON own.city <> peer.city
    LEFT JOIN products ON products.city = own.city AND products.peer_city = peer.city
)
SELECT
    city,
    CAST(row_number() OVER (PARTITION BY city ORDER BY round(similarity, 9) DESC, peer_city) AS INTEGER) AS peer_rank,
    peer_city,
    similarity
FROM cosines
QUALIFY peer_rank <= 3
