WITH grid AS (
    SELECT calendar_date, g.territory, g.channel, sum(amount) AS revenue
    FROM {{order_days}} c
    JOIN (SELECT DISTINCT territory, channel FROM order_facts) g ON true
    LEFT JOIN order_facts f ON order_date = calendar_date
        AND f.territory IS NOT DISTINCT FROM g.territory AND f.channel = g.channel
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (PARTITION BY territory, channel, date_trunc('month', calendar_date)
        ORDER BY calendar_date) AS revenue_mtd,
    sum(revenue) OVER (PARTITION BY territory, channel, date_trunc('quarter', calendar_date)
        ORDER BY calendar_date) AS revenue_qtd,
    sum(revenue) OVER (PARTITION BY territory, channel, date_trunc('year', calendar_date)
        ORDER BY calendar_date) AS revenue_ytd
FROM grid
