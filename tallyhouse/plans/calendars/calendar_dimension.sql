WITH days AS (
    SELECT calendar_date AS d, make_date(year(calendar_date), 1, 1) AS new_year FROM {{order_days}}
)
SELECT d AS calendar_date,
    row_number() OVER (ORDER BY d) AS day_number,
    strftime(d, '%Y%m%d')::INT AS date_key,
    d::TIMESTAMP AS day_begins,
    year(d) AS year_number,
    quarter(d) AS quarter_number,
    month(d) AS month_number,
    day(d) AS day_of_month,
    make_date(year(d), 12, 31) AS year_end,
    day(last_day(d)) AS month_days,
    'Q' || quarter(d) AS quarter_label,
    year(d) || ' Q' || quarter(d) AS year_quarter,
    printf('%d%02d', year(d), quarter(d)) AS quarter_sort,
    strftime(d, '%Y%m')::INT AS month_key,
    strftime(d, '%Y-%m') AS year_month,
    monthname(d) AS month_name,
    dayname(d) AS day_name,
    dayofweek(d) + 1 AS weekday_number,
    d - dayofweek(d)::INT AS week_start,
    d - dayofweek(d)::INT + 6 AS week_end,
    {{week_number(days.d, new_year)}} AS week_number,
    d = DATE '2024-02-29' AS is_today,
    strftime(d, '%Y-%m') = '2024-02' AS is_this_month,
    year(d) = 2024 AS is_this_year,
    d > DATE '2024-02-29' AS is_future
FROM days
