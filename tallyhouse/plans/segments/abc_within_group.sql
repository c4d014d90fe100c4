WITH items AS (
    SELECT year(order_date) AS order_year, item_group, item_key, sum(amount) AS revenue
    FROM order_facts WHERE amount IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *,
        sum(revenue) OVER (cell ORDER BY revenue DESC) AS cumulative, sum(revenue) OVER cell AS total
    FROM items
    WINDOW cell AS (PARTITION BY order_year, item_group)
)
SELECT order_year, item_group, item_key, revenue,
    if(total > 0, cumulative::DOUBLE / total::DOUBLE, NULL) AS cumulative_share,
    {{abc_band}} AS abc_class
FROM ranked
