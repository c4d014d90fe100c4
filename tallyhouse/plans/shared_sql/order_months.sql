SELECT date_trunc('month', calendar_date)::DATE AS month_start, max(calendar_date) AS anchor_date
FROM {{order_days}}
GROUP BY 1
