WITH grid AS (
    SELECT calendar_date, g.territory, g.item_group, sum(amount) AS revenue
    FROM {{order_days}} c
    JOIN (SELECT DISTINCT territory, item_group FROM order_facts) g ON true
    LEFT JOIN order_facts f ON order_date = calendar_date
        AND f.territory IS NOT DISTINCT FROM g.territory
        AND f.item_group IS NOT DISTINCT FROM g.item_group
    GROUP BY ALL
)
SELECT *,
    avg(revenue) OVER (days ROWS 29 PRECEDING) AS average_30,
    avg(revenue) OVER (days ROWS 89 PRECEDING) AS average_90
FROM grid
WINDOW days AS (PARTITION BY territory, item_group ORDER BY calendar_date)
