WITH days AS (
    SELECT max(order_date) AS last_order, unnest(generate_series(
        min(order_date), make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM order_facts
)
SELECT calendar_date, g.territory,
    sum(amount) FILTER (calendar_date <= last_order) AS cumulative_revenue,
    sum(amount) AS cumulative_unchecked
FROM days
JOIN (SELECT DISTINCT territory FROM order_facts) g ON true
LEFT JOIN {{daily_revenue(territory)}} f ON f.territory IS NOT DISTINCT FROM g.territory
    AND order_date <= calendar_date
GROUP BY 1, 2
