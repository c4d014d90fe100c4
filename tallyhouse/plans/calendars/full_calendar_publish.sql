WITH days AS (
    SELECT max(order_date) AS today,
        unnest(generate_series(
            DATE '2007-01-01', make_date(year(today) + 9, 12, 31), INTERVAL 1 DAY
        ))::DATE AS calendar_date
    FROM order_facts
),
starts AS (
    SELECT *,
        date_trunc('year', calendar_date)::DATE AS new_year,
        make_date(year(calendar_date) - (month(calendar_date) < 7)::INT, 7, 1) AS fiscal_start
    FROM days
)
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    calendar_date,
    year(calendar_date)::TEXT AS year_text,
    quarter(calendar_date)::TEXT AS quarter_text,
    {{week_number(calendar_date, new_year)}}::TEXT AS week_text,
    dayofyear(calendar_date)::TEXT AS day_of_year_text,
    day(calendar_date)::TEXT AS day_of_month_text,
    monthname(calendar_date) AS month_name,
    dayname(calendar_date) AS day_name,
    (
        strftime(calendar_date - dayofweek(calendar_date)::INT, '%m%d') BETWEEN '0308' AND '1031'
        OR date_key % 10000 BETWEEN 1101 AND 1107 AND day_name = 'Sunday'
    )::INT AS dst_flag,
    timezone('UTC', timezone('America/Chicago', calendar_date::TIMESTAMP)) AS utc_lower,
    timezone('UTC', timezone('America/Chicago', (calendar_date + 1)::TIMESTAMP)) AS utc_upper,
    year(fiscal_start) + 1 AS fiscal_year,
    date_diff('month', fiscal_start, calendar_date) + 1 AS fiscal_month,
    {{week_number(calendar_date, fiscal_start)}} AS fiscal_week,
    calendar_date - today AS day_offset,
    (day_offset - dayofweek(calendar_date) + dayofweek(today)) // 7 AS week_offset,
    date_diff('month', today, calendar_date) AS month_offset,
    date_diff('quarter', today, calendar_date) AS quarter_offset,
    date_diff('year', today, calendar_date) AS year_offset,
    if(-day_offset BETWEEN 0 AND 119, (-day_offset // 30 + 1) * 30, NULL) AS age_bucket
FROM starts
