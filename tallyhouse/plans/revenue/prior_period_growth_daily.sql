WITH compared AS (
    SELECT calendar_date, g.territory,
        sum(amount) FILTER (order_date = calendar_date) AS revenue,
        sum(amount) FILTER (date_diff('month', order_date, calendar_date) = 1) AS revenue_pm,
        sum(amount) FILTER (date_diff('month', order_date, calendar_date) = 3) AS revenue_pq,
        sum(amount) FILTER (date_diff('month', order_date, calendar_date) = 12) AS revenue_py
    FROM {{order_days}} c
    JOIN (SELECT DISTINCT territory FROM order_facts) g ON true
    LEFT JOIN order_facts f ON f.territory IS NOT DISTINCT FROM g.territory
        AND day(order_date) = day(calendar_date)
    GROUP BY 1, 2
)
SELECT *,
    {{growth(revenue, revenue_pm)}} AS mom,
    {{growth(revenue, revenue_pq)}} AS qoq,
    {{growth(revenue, revenue_py)}} AS yoy,
    {{growth_ratio(revenue, revenue_pm)}} AS mom_ratio,
    {{growth_ratio(revenue, revenue_pq)}} AS qoq_ratio,
    {{growth_ratio(revenue, revenue_py)}} AS yoy_ratio
FROM compared
