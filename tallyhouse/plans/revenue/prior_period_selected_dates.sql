WITH selected AS (
    SELECT calendar_date AS d FROM {{order_days}}
    WHERE NOT (month(d) = 12 AND day(d) >= 20) AND NOT (month(d) = 1 AND day(d) <= 10)
),
months AS (
    SELECT date_trunc('month', d)::DATE AS m, list(day(d)) AS day_numbers,
        count(*) = day(last_day(min(d))) AS is_whole
    FROM selected GROUP BY 1
),
own AS (
    SELECT date_trunc('quarter', d)::DATE AS quarter_start, channel,
        sum(amount) AS revenue, nullif(count(DISTINCT customer_key), 0) AS customers
    FROM selected JOIN order_facts ON order_date = d
    GROUP BY 1, 2
),
earlier AS (
    SELECT date_trunc('quarter', m)::DATE AS quarter_start, channel, m,
        date_diff('month', order_date, m) AS back,
        sum(amount) AS amount, nullif(count(DISTINCT customer_key), 0) AS buyers
    FROM months JOIN order_facts ON date_diff('month', order_date, m) IN (3, 12)
        AND (is_whole OR list_contains(day_numbers, day(order_date)))
    GROUP BY 1, 2, 3, 4
)
SELECT quarter_start, channel,
    revenue, sum(amount) FILTER (back = 3) AS revenue_pq, sum(amount) FILTER (back = 12) AS revenue_py,
    customers,
    (sum(buyers) FILTER (back = 3))::BIGINT AS customers_pq,
    (sum(buyers) FILTER (back = 12))::BIGINT AS customers_py
FROM (SELECT DISTINCT date_trunc('quarter', d)::DATE AS quarter_start FROM selected)
JOIN (SELECT DISTINCT channel FROM order_facts) ON true
LEFT JOIN own USING (quarter_start, channel)
LEFT JOIN earlier USING (quarter_start, channel)
GROUP BY quarter_start, channel, revenue, customers
