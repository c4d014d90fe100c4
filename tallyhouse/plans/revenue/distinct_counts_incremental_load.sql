WITH placed AS (
    SELECT *, CASE WHEN period_level != 'total'
        THEN date_trunc(replace(period_level, 'total', 'day'), order_date)::DATE
    END AS period_start
    FROM (
        SELECT *, unnest(['day', 'month', 'quarter', 'year', 'total']) AS period_level
        FROM order_facts
    )
)
SELECT channel, period_level, period_start,
    nullif(count(DISTINCT customer_key), 0) AS customers,
    nullif(count(DISTINCT item_key), 0) AS items,
    nullif(count(DISTINCT order_id), 0) AS orders
FROM placed
GROUP BY period_level, period_start, ROLLUP (channel)
