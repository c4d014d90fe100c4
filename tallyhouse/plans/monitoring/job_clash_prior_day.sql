SELECT server_name, moment::DATE AS clash_date, strftime(moment, '%H%M%S')::INT AS time_key, running
FROM {{occupied_seconds}}
WHERE clash_date = DATE '2024-03-19'
