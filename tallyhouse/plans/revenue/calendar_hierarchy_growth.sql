WITH month_parts AS (
    SELECT period_level, months_back,
        date_trunc(period_level, calendar_date)::DATE AS period_start,
        date_trunc('month', calendar_date)::DATE AS m,
        list(day(calendar_date)) AS day_numbers,
        count(*) = day(last_day(min(calendar_date))) AS is_whole
    FROM {{order_days}}
    JOIN (VALUES ('day', 1), ('month', 1), ('quarter', 3), ('year', 12))
        levels(period_level, months_back) ON true
    GROUP BY 1, 2, 3, 4
),
daily AS {{daily_revenue(channel)}},
per_month AS (
    SELECT g.channel, period_level, period_start,
        (SELECT sum(amount) FROM daily f WHERE f.channel = g.channel
            AND date_trunc('month', order_date) = m
            AND list_contains(day_numbers, day(order_date))) AS own,
        (SELECT sum(amount) FROM daily f WHERE f.channel = g.channel
            AND date_trunc('month', order_date) = m - to_months(months_back)
            AND (is_whole OR list_contains(day_numbers, day(order_date)))) AS earlier
    FROM month_parts JOIN (SELECT DISTINCT channel FROM order_facts) g ON true
    UNION ALL
    SELECT channel, 'total', NULL, amount, NULL FROM daily
)
SELECT channel, period_level, period_start,
    sum(own) AS revenue,
    sum(earlier) AS prior_revenue,
    {{growth(revenue, prior_revenue)}} AS growth,
    {{growth_ratio(revenue, prior_revenue)}} AS growth_ratio
FROM per_month
GROUP BY 1, 2, 3
