WITH running AS (
    SELECT calendar_date AS d, g.territory,
        sum(amount) AS ytd,
        sum(amount) FILTER (quarter(order_date) = quarter(calendar_date)) AS qtd,
        sum(amount) FILTER (month(order_date) = month(calendar_date)) AS mtd
    FROM {{order_days}} c
    JOIN (SELECT DISTINCT territory FROM order_facts) g ON true
    LEFT JOIN {{daily_revenue(territory)}} f ON f.territory IS NOT DISTINCT FROM g.territory
        AND year(order_date) = year(calendar_date) AND order_date <= calendar_date
    GROUP BY 1, 2
)
SELECT r.d AS calendar_date, r.territory,
    r.ytd, y.ytd AS pytd,
    {{growth(r.ytd, y.ytd)}} AS yoytd, {{growth_ratio(r.ytd, y.ytd)}} AS yoytd_ratio,
    r.qtd, q.qtd AS pqtd,
    {{growth(r.qtd, q.qtd)}} AS qoqtd, {{growth_ratio(r.qtd, q.qtd)}} AS qoqtd_ratio,
    r.mtd, m.mtd AS pmtd,
    {{growth(r.mtd, m.mtd)}} AS momtd, {{growth_ratio(r.mtd, m.mtd)}} AS momtd_ratio
FROM running r
LEFT JOIN running y ON y.territory IS NOT DISTINCT FROM r.territory AND y.d = {{months_back(r.d, 12)}}
LEFT JOIN running q ON q.territory IS NOT DISTINCT FROM r.territory AND q.d = {{months_back(r.d, 3)}}
LEFT JOIN running m ON m.territory IS NOT DISTINCT FROM r.territory AND m.d = {{months_back(r.d, 1)}}
