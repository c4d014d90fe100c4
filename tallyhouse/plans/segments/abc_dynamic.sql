WITH items AS (
    SELECT year(order_date) AS order_year, territory, item_key, sum(amount) AS worth,
        sum(amount) FILTER (item_group IN ('Lanterns', 'Ropes')) AS shown
    FROM order_facts WHERE amount IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, sum(worth) OVER (cell ORDER BY worth DESC) AS cumulative, sum(worth) OVER cell AS total
    FROM items
    WINDOW cell AS (PARTITION BY order_year, territory)
)
SELECT order_year, territory, abc_class,
    count(*) AS item_count, sum(worth) AS revenue, sum(shown) AS shown_revenue
FROM ranked
JOIN (VALUES ('A', 0, 7), ('B', 7, 9), ('C', 9, 10), ('A+B', 0, 9)) bands(abc_class, low, high)
    ON total > 0 AND cumulative * 10 > total * low AND cumulative * 10 <= total * high
GROUP BY 1, 2, 3
