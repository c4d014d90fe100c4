SELECT account_id, balance_date, revision, ledger, balance, loaded_at
FROM account_balances
QUALIFY row_number() OVER (PARTITION BY account_id, balance_date ORDER BY revision DESC) = 1
