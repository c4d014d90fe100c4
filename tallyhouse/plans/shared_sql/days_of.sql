SELECT unnest(generate_series(min($2), max($2), INTERVAL 1 DAY))::DATE AS calendar_date FROM $1
