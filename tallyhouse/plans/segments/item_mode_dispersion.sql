WITH modes AS (
    SELECT item_key, amount AS mode_amount, count(*) AS times
    FROM order_facts WHERE amount IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY times DESC, amount) = 1
)
SELECT item_key, count(amount) AS amount_count, mode_amount, coalesce(times, 0) AS mode_count,
    var_samp(amount - mode_amount) AS sample_variance,
    var_pop(amount - mode_amount) AS population_variance,
    stddev_samp(amount - mode_amount) AS sample_stddev,
    stddev_pop(amount - mode_amount) AS population_stddev
FROM (SELECT item_key, amount::DECIMAL(28, 2) AS amount FROM order_facts)
LEFT JOIN modes USING (item_key)
GROUP BY ALL
