WITH loaded AS (SELECT * FROM order_facts WHERE loaded_at < TIMESTAMP '2024-03-20')
SELECT month_start, 3 AS published_by, line_count, calendar_days, revenue
FROM {{sales_months(loaded)}}
