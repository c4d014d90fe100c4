WITH any_role AS (SELECT unnest([order_date, due_date, ship_date]) AS d FROM order_facts),
months AS (
    SELECT DISTINCT date_trunc('month', calendar_date)::DATE AS month_start
    FROM {{days_of(any_role, d)}}
)
SELECT month_start, channel,
    sum(amount) FILTER (date_trunc('month', order_date) = month_start) AS ordered_revenue,
    sum(amount) FILTER (date_trunc('month', due_date) = month_start) AS due_revenue,
    sum(amount) FILTER (date_trunc('month', ship_date) = month_start) AS shipped_revenue,
    sum(amount) FILTER (year(due_date) = year(month_start) AND due_date <= last_day(month_start))
        AS due_revenue_ytd
FROM months JOIN order_facts ON true
GROUP BY 1, 2
