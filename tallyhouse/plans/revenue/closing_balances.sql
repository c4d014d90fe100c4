WITH counted AS (
    SELECT * FROM account_balances
    QUALIFY row_number() OVER (PARTITION BY account_id, balance_date ORDER BY revision DESC) = 1
),
months AS (
    SELECT date_trunc('month', calendar_date)::DATE AS month_start, max(calendar_date) AS closing_date
    FROM {{days_of(account_balances, balance_date)}}
    GROUP BY 1
)
SELECT month_start, ledger, closing_date,
    count(c.balance) FILTER (balance_date = closing_date) AS accounts,
    sum(c.balance) FILTER (balance_date = closing_date) AS balance,
    sum(c.balance) FILTER (balance_date = {{months_back(closing_date, 3)}}) AS balance_pq,
    sum(c.balance) FILTER (balance_date = {{months_back(closing_date, 12)}}) AS balance_py
FROM months JOIN counted c ON true
GROUP BY 1, 2, 3
