WITH facts AS (
    SELECT o_custkey, true AS is_line, {{money(l_extendedprice)}} AS price, l_returnflag
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
    UNION ALL
    SELECT o_custkey, false, {{money(o_totalprice)}}, NULL FROM orders
)
SELECT r_name AS region_name, n_name AS nation_name, c_mktsegment AS segment,
    count(*) FILTER (is_line) AS line_count,
    sum(price) FILTER (is_line) AS line_revenue,
    sum(price) FILTER (l_returnflag = 'R') AS returned_revenue,
    count(*) FILTER (NOT is_line) AS order_count,
    sum(price) FILTER (NOT is_line) AS order_total
FROM facts
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY 1, 2, 3
