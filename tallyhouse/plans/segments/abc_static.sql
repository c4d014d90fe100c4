WITH items AS (SELECT item_key, coalesce(sum(amount), 0) AS revenue FROM order_facts GROUP BY 1),
ranked AS (
    SELECT *,
        (SELECT sum(other.revenue) FROM items other WHERE other.revenue >= own.revenue) AS cumulative,
        (SELECT sum(revenue) FROM items) AS total
    FROM items own
)
SELECT item_key, revenue,
    cumulative AS cumulative_revenue,
    if(total > 0, cumulative::DOUBLE / total::DOUBLE, NULL) AS cumulative_share,
    CASE WHEN total <= 0 THEN NULL
        WHEN cumulative * 10 <= total * 7 THEN 'A'
        WHEN cumulative * 10 <= total * 9 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
