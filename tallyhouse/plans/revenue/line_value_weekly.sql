WITH weeks AS (
    SELECT calendar_date - dayofweek(calendar_date)::INT AS week_start,
        min(calendar_date) AS first_day, max(calendar_date) AS anchor
    FROM {{order_days}}
    GROUP BY 1
),
marked AS (
    SELECT week_start, channel, amount,
        order_date BETWEEN first_day AND anchor AS own,
        order_date BETWEEN date_trunc('quarter', anchor) AND anchor AS qtd,
        order_date + 364 BETWEEN first_day AND anchor AS earlier
    FROM weeks JOIN order_facts ON true
)
SELECT week_start, channel,
    avg(amount) FILTER (own) AS mean_amount,
    avg(amount) FILTER (qtd) AS mean_amount_qtd,
    avg(amount) FILTER (earlier) AS mean_amount_same_weekday_py,
    max(amount) FILTER (own) AS max_amount,
    max(amount) FILTER (qtd) AS max_amount_qtd,
    max(amount) FILTER (earlier) AS max_amount_same_weekday_py
FROM marked
GROUP BY 1, 2
