WITH months AS (
    SELECT date_trunc('month', calendar_date)::DATE AS month_start,
        max(calendar_date) AS anchor,
        list(day(calendar_date)) AS day_numbers,
        count(*) = day(last_day(anchor)) AS is_whole
    FROM {{order_days}}
    GROUP BY 1
),
marked AS (
    SELECT month_start, territory, amount, quantity, order_id,
        order_date BETWEEN month_start AND anchor AS own,
        order_date BETWEEN date_trunc('quarter', anchor) AND anchor AS qtd,
        order_date BETWEEN date_trunc('year', anchor) AND anchor AS ytd,
        order_date BETWEEN anchor - 364 AND anchor AS mat,
        date_diff('month', order_date, month_start) = 12
            AND (is_whole OR list_contains(day_numbers, day(order_date))) AS py
    FROM months JOIN order_facts ON true
)
SELECT month_start, territory,
    sum(amount) FILTER (own) AS revenue,
    sum(amount) FILTER (qtd) AS revenue_qtd,
    sum(amount) FILTER (ytd) AS revenue_ytd,
    sum(amount) FILTER (mat) AS revenue_mat,
    sum(amount) FILTER (py) AS revenue_py,
    {{growth(revenue, revenue_py)}} AS revenue_yoy,
    {{growth_ratio(revenue, revenue_py)}} AS revenue_yoy_ratio,
    (sum(quantity) FILTER (own))::BIGINT AS units,
    (sum(quantity) FILTER (qtd))::BIGINT AS units_qtd,
    (sum(quantity) FILTER (ytd))::BIGINT AS units_ytd,
    (sum(quantity) FILTER (mat))::BIGINT AS units_mat,
    (sum(quantity) FILTER (py))::BIGINT AS units_py,
    {{growth(units, units_py)}} AS units_yoy,
    {{growth_ratio(units, units_py)}} AS units_yoy_ratio,
    nullif(count(DISTINCT order_id) FILTER (own), 0) AS orders,
    nullif(count(DISTINCT order_id) FILTER (qtd), 0) AS orders_qtd,
    nullif(count(DISTINCT order_id) FILTER (ytd), 0) AS orders_ytd,
    nullif(count(DISTINCT order_id) FILTER (mat), 0) AS orders_mat,
    nullif(count(DISTINCT order_id) FILTER (py), 0) AS orders_py,
    {{growth(orders, orders_py)}} AS orders_yoy,
    {{growth_ratio(orders, orders_py)}} AS orders_yoy_ratio
FROM marked
GROUP BY 1, 2
