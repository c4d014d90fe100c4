WITH days AS (SELECT calendar_date AS d, min(calendar_date) OVER () AS first_day FROM {{order_days}})
SELECT d AS calendar_date,
    count(*) OVER (PARTITION BY year(d) ORDER BY d) AS year_day_number,
    count(*) OVER (PARTITION BY year(d), quarter(d) ORDER BY d) AS quarter_day_number,
    year(d) - year(first_day) + 1 AS year_index,
    (year_index - 1) * 4 + quarter(d) AS quarter_index,
    (year_index - 1) * 12 + month(d) AS month_index,
    count(*) FILTER (dayofweek(d) = 0 OR d = first_day) OVER (ORDER BY d) AS week_index,
    if({{months_back(d, 1)}} < first_day, NULL, {{months_back(d, 1)}}) AS prior_month_date,
    if({{months_back(d, 3)}} < first_day, NULL, {{months_back(d, 3)}}) AS prior_quarter_date,
    if({{months_back(d, 12)}} < first_day, NULL, {{months_back(d, 12)}}) AS prior_year_date
FROM days
