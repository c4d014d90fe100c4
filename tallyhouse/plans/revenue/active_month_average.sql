WITH anchors AS (
    SELECT max(calendar_date) AS anchor_date FROM {{order_days}}
    GROUP BY date_trunc('quarter', calendar_date)
)
SELECT anchor_date, customer_key,
    sum(amount) AS revenue_12m,
    count(DISTINCT monthname(order_date)) AS active_months,
    revenue_12m::DOUBLE / active_months AS average_per_month
FROM anchors
JOIN order_facts ON order_date > {{months_back(anchor_date, 12)}} AND order_date <= anchor_date
WHERE customer_key IS NOT NULL
GROUP BY 1, 2
