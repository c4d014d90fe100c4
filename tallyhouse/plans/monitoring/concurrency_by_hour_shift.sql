SELECT server_name, moment::DATE AS clash_date, hour(moment) AS hour_number,
    CASE WHEN moment::TIME < TIME '07:00' THEN 3 WHEN moment::TIME < TIME '15:30' THEN 1 ELSE 2 END
        AS shift_number,
    count(*) AS busy_seconds,
    sum(running)::BIGINT AS job_seconds,
    max(running) AS peak_running,
    avg(running) AS mean_running
FROM {{occupied_seconds}}
GROUP BY 1, 2, 3, 4
