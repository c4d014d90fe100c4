WITH seconds AS (SELECT n, TIMESTAMP '2000-01-01' + to_seconds(n) AS t FROM range(86400) r(n)),
starts AS (SELECT run_time, count(*) AS runs FROM {{runs}} GROUP BY 1)
SELECT strftime(t, '%H%M%S')::INT AS time_key,
    hour(t) AS hour_number,
    minute(t) AS minute_number,
    second(t) AS second_number,
    n // 60 AS minute_key,
    n + 1 AS second_key,
    strftime(t, '%-I:00 %p') AS hour_label,
    strftime(t, '%-I:%M %p') AS minute_label,
    strftime(t, '%H:00:00') AS military_hour,
    strftime(t, '%H:%M:00') AS military_minute,
    strftime(t, '%H:%M:%S') AS military_time,
    CASE WHEN military_time < '07:00:00' THEN 3 WHEN military_time < '15:30:00' THEN 1 ELSE 2 END
        AS shift_number,
    'Shift ' || shift_number AS shift_name,
    coalesce(runs, 0) AS runs_started
FROM seconds LEFT JOIN starts ON run_time = strftime(t, '%H%M%S')::INT
