SELECT $1, order_date, sum(amount) AS amount FROM order_facts GROUP BY ALL
