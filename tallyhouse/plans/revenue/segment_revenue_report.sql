WITH sales AS (
    SELECT o_orderdate::DATE AS d, c_mktsegment AS segment, {{money(o_totalprice)}} AS amount
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    WHERE o_orderdate IS NOT NULL
),
months AS (
    SELECT date_trunc('month', calendar_date)::DATE AS month_start,
        list(day(calendar_date)) AS day_numbers,
        count(*) = day(last_day(min(calendar_date))) AS is_whole
    FROM {{days_of(sales, d)}}
    GROUP BY 1
)
SELECT month_start, segment,
    sum(amount) FILTER (date_trunc('month', d) = month_start) AS revenue,
    sum(amount) FILTER (year(d) = year(month_start) AND d <= last_day(month_start)) AS revenue_ytd,
    sum(amount) FILTER (date_diff('month', d, month_start) = 12
        AND (is_whole OR list_contains(day_numbers, day(d)))) AS revenue_py,
    {{growth(revenue, revenue_py)}} AS revenue_yoy,
    {{growth_ratio(revenue, revenue_py)}} AS revenue_yoy_ratio
FROM months JOIN sales ON true
GROUP BY 1, 2
