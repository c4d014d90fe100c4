WITH yearly AS (
    SELECT year(order_date) AS y, customer_key, sum(amount) AS worth
    FROM order_facts WHERE amount IS NOT NULL AND customer_key IS NOT NULL
    GROUP BY 1, 2
),
classes AS (
    SELECT *,
        sum(worth) OVER (PARTITION BY y ORDER BY worth DESC) AS cumulative,
        sum(worth) OVER (PARTITION BY y) AS total,
        CASE WHEN total <= 0 THEN 'C'
            WHEN cumulative * 10 <= total * 7 THEN 'A'
            WHEN cumulative * 10 <= total * 9 THEN 'B'
            ELSE 'C'
        END AS abc_class
    FROM yearly
)
SELECT coalesce(later.y, earlier.y + 1) AS order_year,
    coalesce(earlier.abc_class, 'none') AS prior_class,
    coalesce(later.abc_class, 'none') AS current_class,
    count(*) AS customer_count, sum(earlier.worth) AS prior_revenue, sum(later.worth) AS revenue
FROM classes earlier
FULL JOIN classes later ON later.customer_key = earlier.customer_key AND later.y = earlier.y + 1
WHERE order_year > (SELECT min(y) FROM yearly) AND order_year <= (SELECT max(y) FROM yearly)
GROUP BY 1, 2, 3
