WITH days AS (
    SELECT calendar_date, channel, amount::DOUBLE AS amount
    FROM {{order_days}}
    JOIN (SELECT DISTINCT channel FROM order_facts) ON true
    LEFT JOIN (SELECT order_date AS calendar_date, channel, amount FROM order_facts)
        USING (calendar_date, channel)
)
SELECT DISTINCT calendar_date, channel,
    quantile_cont(amount, 0.5) OVER mtd AS median_mtd,
    quantile_cont(amount, 0.5) OVER ytd AS median_ytd,
    quantile_cont(amount, 0.5) OVER mat AS median_mat,
    quantile_cont(amount, 0.5) OVER history AS median_cumulative,
    quantile_cont(amount, 0.9) OVER mtd AS p90_mtd,
    quantile_cont(amount, 0.9) OVER ytd AS p90_ytd,
    quantile_cont(amount, 0.9) OVER mat AS p90_mat,
    quantile_cont(amount, 0.9) OVER history AS p90_cumulative
FROM days
WINDOW mtd AS (PARTITION BY channel, date_trunc('month', calendar_date) ORDER BY calendar_date),
    ytd AS (PARTITION BY channel, year(calendar_date) ORDER BY calendar_date),
    mat AS (PARTITION BY channel ORDER BY calendar_date RANGE INTERVAL 364 DAYS PRECEDING),
    history AS (PARTITION BY channel ORDER BY calendar_date)
