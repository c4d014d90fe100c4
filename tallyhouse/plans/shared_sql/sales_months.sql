SELECT month_start, coalesce(line_count, 0) AS line_count, calendar_days, revenue
FROM (
    SELECT date_trunc('month', calendar_date)::DATE AS month_start, count(*) AS calendar_days
    FROM {{days_of($1, order_date)}}
    GROUP BY 1
)
LEFT JOIN (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
        sum(amount) AS revenue
    FROM $1
    GROUP BY 1
) USING (month_start)
