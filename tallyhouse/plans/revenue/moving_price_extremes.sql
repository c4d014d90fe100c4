WITH lines AS (
    SELECT l_suppkey AS supplier_key, l_shipdate::DATE AS ship_day,
        CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice END AS price
    FROM lineitem
    WHERE l_shipdate IS NOT NULL
)
SELECT d.supplier_key, d.ship_day,
    max(price) FILTER (l.ship_day > d.ship_day - 365) AS high_mat,
    min(price) FILTER (l.ship_day > d.ship_day - 365) AS low_mat,
    sum(price) FILTER (l.ship_day > d.ship_day - 365) AS total_mat,
    max(price) AS high_cumulative, min(price) AS low_cumulative, sum(price) AS total_cumulative
FROM (SELECT DISTINCT supplier_key, ship_day FROM lines) d
JOIN lines l ON l.supplier_key IS NOT DISTINCT FROM d.supplier_key AND l.ship_day <= d.ship_day
GROUP BY ALL
