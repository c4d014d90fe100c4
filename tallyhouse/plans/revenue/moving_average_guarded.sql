SELECT g.territory, g.order_date,
    count(*) AS window_lines,
    if(count(*) < 30, NULL, sum(amount)::DOUBLE / count(*)) AS moving_average
FROM (SELECT DISTINCT territory, order_date FROM order_facts) g
JOIN order_facts f ON f.territory IS NOT DISTINCT FROM g.territory
    AND f.order_date BETWEEN g.order_date - 29 AND g.order_date
GROUP BY 1, 2
