SELECT month_start, item_key, anchor_date,
    sum(amount) FILTER (anchor_date - order_date BETWEEN 0 AND 364) AS mat,
    sum(amount) FILTER (anchor_date - order_date BETWEEN 365 AND 729) AS pmat,
    {{growth(mat, pmat)}} AS aoa,
    {{growth_ratio(mat, pmat)}} AS aoa_ratio
FROM {{order_months}} JOIN order_facts ON true
GROUP BY 1, 2, 3
