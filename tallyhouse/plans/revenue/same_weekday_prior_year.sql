WITH daily AS {{daily_revenue(territory)}}
SELECT calendar_date, g.territory, calendar_date - 364 AS prior_date,
    own.amount AS revenue,
    earlier.amount AS prior_revenue,
    {{growth(revenue, prior_revenue)}} AS growth,
    {{growth_ratio(revenue, prior_revenue)}} AS growth_ratio
FROM {{order_days}} c
JOIN (SELECT DISTINCT territory FROM order_facts) g ON true
LEFT JOIN daily own ON own.territory IS NOT DISTINCT FROM g.territory
    AND own.order_date = calendar_date
LEFT JOIN daily earlier ON earlier.territory IS NOT DISTINCT FROM g.territory
    AND earlier.order_date = calendar_date - 364
