WITH last_orders AS (
    SELECT calendar_date, g.channel, customer_key, max(order_date) AS latest
    FROM {{order_days}} c
    JOIN (SELECT DISTINCT channel FROM order_facts) g ON true
    LEFT JOIN order_facts f ON f.channel = g.channel
        AND order_date BETWEEN calendar_date - 365 AND calendar_date
    GROUP BY ALL
)
SELECT calendar_date, channel,
    nullif(count(customer_key) FILTER (latest = calendar_date), 0) AS customers,
    nullif(count(customer_key) FILTER (latest >= date_trunc('month', calendar_date)), 0)
        AS customers_mtd,
    nullif(count(customer_key) FILTER (latest >= date_trunc('quarter', calendar_date)), 0)
        AS customers_qtd,
    nullif(count(customer_key) FILTER (latest >= date_trunc('year', calendar_date)), 0)
        AS customers_ytd,
    nullif(count(customer_key) FILTER (latest > calendar_date - 365), 0) AS customers_mat
FROM last_orders
GROUP BY calendar_date, channel
