SELECT line_id,
    order_date,
    order_date - today AS day_offset,
    ((order_date - dayofweek(order_date)::INT) - (today - dayofweek(today)::INT)) // 7 AS week_offset,
    date_diff('month', today, order_date) AS month_offset,
    date_diff('quarter', today, order_date) AS quarter_offset,
    date_diff('year', today, order_date) AS year_offset,
    if(today - order_date BETWEEN 0 AND 119, ((today - order_date) // 30 + 1) * 30, NULL) AS age_bucket
FROM (SELECT *, DATE '2024-02-29' AS today FROM order_facts)
