SELECT month_start, g.item_group,
    sum(amount) FILTER (year(order_date) = year(month_start) AND order_date <= anchor_date)
        AS revenue_ytd,
    sum(amount) FILTER (year(order_date) = year(month_start) - 1) AS previous_year_revenue,
    revenue_ytd::DOUBLE / nullif(previous_year_revenue, 0)::DOUBLE AS attainment
FROM {{order_months}} c
JOIN (SELECT DISTINCT item_group FROM order_facts) g ON true
JOIN order_facts f ON f.item_group IS NOT DISTINCT FROM g.item_group
GROUP BY 1, 2
