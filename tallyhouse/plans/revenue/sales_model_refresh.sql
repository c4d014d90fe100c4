SELECT month_start, 1 AS published_by, line_count, calendar_days, revenue
FROM {{sales_months(order_facts)}}
