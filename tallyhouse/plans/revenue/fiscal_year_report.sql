WITH cells AS (
    SELECT *,
        make_date(year(month_start) - (month(month_start) < 7)::INT, 7, 1) AS year_start,
        {{months_back(anchor_date, 12)}} AS prior_anchor
    FROM {{order_months}}, (SELECT DISTINCT territory FROM order_facts)
),
lines AS (
    SELECT c.*, amount, customer_key,
        order_date >= year_start AS in_fytd,
        order_date <= prior_anchor AS in_pfytd
    FROM cells c
    LEFT JOIN order_facts f ON f.territory IS NOT DISTINCT FROM c.territory
        AND order_date BETWEEN year_start - INTERVAL 1 YEAR AND anchor_date
)
SELECT month_start, territory,
    year(year_start) + 1 AS fiscal_year,
    date_diff('month', year_start, month_start) + 1 AS fiscal_month,
    sum(amount) FILTER (in_fytd) AS revenue_fytd,
    sum(amount) FILTER (in_pfytd) AS revenue_pfytd,
    sum(amount) FILTER (NOT in_fytd) AS revenue_pfy,
    {{growth(revenue_fytd, revenue_pfytd)}} AS revenue_growth,
    {{growth_ratio(revenue_fytd, revenue_pfytd)}} AS revenue_growth_ratio,
    nullif(count(DISTINCT customer_key) FILTER (in_fytd), 0) AS customers_fytd,
    nullif(count(DISTINCT customer_key) FILTER (in_pfytd), 0) AS customers_pfytd,
    nullif(count(DISTINCT customer_key) FILTER (NOT in_fytd), 0) AS customers_pfy,
    {{growth(customers_fytd, customers_pfytd)}} AS customers_growth,
    {{growth_ratio(customers_fytd, customers_pfytd)}} AS customers_growth_ratio
FROM lines
GROUP BY month_start, territory, year_start
