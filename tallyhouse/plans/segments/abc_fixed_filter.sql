WITH parts AS (
    SELECT year(l_shipdate) AS ship_year, l_partkey, sum({{money(l_extendedprice)}}) AS worth
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_retailprice >= 910 AND NOT isnan(p_retailprice)
    GROUP BY 1, 2
    HAVING worth IS NOT NULL
),
ranked AS (
    SELECT *, sum(worth) OVER (cell ORDER BY worth DESC) AS cumulative, sum(worth) OVER cell AS total
    FROM parts
    WINDOW cell AS (PARTITION BY ship_year)
)
SELECT ship_year, {{abc_band}} AS abc_class, count(*) AS part_count, sum(worth) AS revenue
FROM ranked
WHERE abc_class IS NOT NULL
GROUP BY 1, 2
