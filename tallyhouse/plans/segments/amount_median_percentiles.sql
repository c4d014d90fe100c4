SELECT channel, year(order_date) AS order_year,
    count(amount) AS amount_count,
    quantile_cont(amount::DOUBLE, 0.25) AS p25,
    quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
    quantile_cont(amount::DOUBLE, 0.75) AS p75,
    quantile_cont(amount::DOUBLE, 0.9) AS p90,
    quantile_cont(amount::DOUBLE, 0.99) AS p99
FROM order_facts
GROUP BY 1, 2
