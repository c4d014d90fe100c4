WITH placed AS (
    SELECT *, year(order_date) + (month(order_date) >= 7)::INT AS fiscal_year,
        make_date(fiscal_year - 1, 7, 1) AS fiscal_year_start
    FROM {{daily_revenue(channel)}}
),
weeks AS (
    SELECT channel, fiscal_year,
        date_diff('month', fiscal_year_start, order_date) + 1 AS fiscal_month,
        {{week_number(order_date, fiscal_year_start)}} AS fiscal_week,
        fiscal_year_start,
        make_date(fiscal_year, 6, 30) AS fiscal_year_end,
        fiscal_year - 1 AS prior_fiscal_year,
        sum(amount) AS revenue
    FROM placed
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY channel, fiscal_year ORDER BY fiscal_month, fiscal_week)
    AS fiscal_ytd
FROM weeks
