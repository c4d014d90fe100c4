WITH days AS (
    SELECT unnest(generate_series(
        DATE '2007-01-01', make_date(year(max(order_date)) + 9, 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM order_facts
),
starts AS (
    SELECT calendar_date,
        date_trunc('year', calendar_date)::DATE AS new_year,
        date_trunc('month', calendar_date)::DATE AS new_month
    FROM days
)
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    calendar_date,
    date_key // 100 AS month_key,
    year(calendar_date) * 10 + quarter(calendar_date) AS quarter_key,
    year(calendar_date) * 100 + {{week_number(calendar_date, new_year)}} AS week_key,
    {{week_number(calendar_date, new_month)}} AS week_of_month,
    calendar_date - 364 AS same_weekday_py,
    strftime(same_weekday_py, '%Y%m%d')::INT AS same_weekday_py_key,
    strftime(calendar_date, '%m-%d-%Y') AS text_date,
    dayofyear(calendar_date) AS day_of_year,
    strftime(calendar_date, '%b') AS month_abbr,
    strftime(calendar_date, '%a') AS day_abbr,
    strftime(calendar_date, '%Y %b') AS year_month,
    new_month::TIMESTAMP AS month_begins,
    last_day(calendar_date) + TIME '23:59:59' AS month_ends,
    (new_month - 1) + TIME '23:59:59' AS prior_month_ends,
    make_date(year(calendar_date), 12, 31) + TIME '23:59:59' AS year_ends,
    if(day(calendar_date) = 1, 'Y', 'N') AS first_day_yn,
    if(calendar_date = last_day(calendar_date), 'Y', 'N') AS last_day_yn,
    if(isodow(calendar_date) <= 5, 'Y', 'N') AS weekday_yn
FROM starts
