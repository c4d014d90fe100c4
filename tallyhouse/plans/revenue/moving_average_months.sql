WITH grid AS (
    SELECT month_start, item_key,
        sum(amount) FILTER (order_date BETWEEN month_start AND anchor_date) AS revenue
    FROM {{order_months}} JOIN order_facts ON true
    GROUP BY 1, 2
)
SELECT *,
    (sum(revenue) OVER three)::DOUBLE / count(*) OVER three AS average_3,
    (sum(revenue) OVER twelve)::DOUBLE / count(*) OVER twelve AS average_12,
    avg(revenue) OVER three AS active_average_3,
    avg(revenue) OVER twelve AS active_average_12
FROM grid
WINDOW three AS (PARTITION BY item_key ORDER BY month_start ROWS 2 PRECEDING),
    twelve AS (PARTITION BY item_key ORDER BY month_start ROWS 11 PRECEDING)
