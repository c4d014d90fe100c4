SELECT territory, year(order_date) AS order_year,
    count(*) AS day_count,
    median(amount::DOUBLE) AS median_daily,
    var_samp(amount) AS sample_variance,
    var_pop(amount) AS population_variance,
    stddev_samp(amount) AS sample_stddev,
    stddev_pop(amount) AS population_stddev
FROM {{daily_revenue(territory)}}
WHERE amount IS NOT NULL
GROUP BY 1, 2
