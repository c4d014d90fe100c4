WITH grouped_runs AS (
    SELECT server_name, dayname(run_day) AS day_name,
        CASE WHEN run_time < 70000 THEN 3 WHEN run_time < 153000 THEN 1 ELSE 2 END AS shift_number,
        run_status, duration_seconds
    FROM {{runs}}
)
SELECT * FROM {{duration_stats(grouped_runs)}}
