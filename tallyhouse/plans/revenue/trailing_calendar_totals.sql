WITH days AS (
    SELECT calendar_date,
        {{months_back(calendar_date, 1)}} AS month_ago,
        {{months_back(calendar_date, 12)}} AS year_ago
    FROM {{order_days}}
)
SELECT calendar_date, item_group,
    sum(amount) FILTER (order_date > month_ago AND order_date <= calendar_date) AS trailing_month,
    sum(amount) FILTER (order_date > year_ago AND order_date <= calendar_date) AS trailing_year
FROM days JOIN {{daily_revenue(item_group)}} ON true
GROUP BY 1, 2
