WITH customers AS (
    SELECT channel, year(order_date) AS order_year, customer_key, sum(amount)::DOUBLE AS revenue
    FROM order_facts WHERE customer_key IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT channel, order_year,
    count(*) AS customer_count,
    median(revenue) AS median_revenue,
    var_samp(revenue) AS sample_variance,
    var_pop(revenue) AS population_variance,
    stddev_samp(revenue) AS sample_stddev,
    stddev_pop(revenue) AS population_stddev
FROM customers
GROUP BY 1, 2
