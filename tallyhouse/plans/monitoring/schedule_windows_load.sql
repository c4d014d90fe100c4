WITH entries AS (
    SELECT schedule_id, server_name, unnest(attached_jobs).job_id AS job_id FROM agent_schedules
),
windows AS (SELECT *, {{packed_clock(active_start_time)}} AS window_start FROM agent_schedules)
SELECT schedule_id, server_name,
    format('{} ({})', schedule_name, schedule_id) AS full_name,
    enabled <> 0 AS is_enabled,
    window_start,
    if(freq_subday_type IN (2, 4, 8), {{packed_clock(active_end_time)}},
        strftime(DATE '2000-01-01' + window_start::TIME + INTERVAL 1 MINUTE, '%H:%M:%S')) AS window_end,
    CASE WHEN window_start < '07:00:00' THEN 3 WHEN window_start < '15:30:00' THEN 1
        WHEN window_start IS NOT NULL THEN 2 END AS shift_number,
    (SELECT nullif(count(job_id), 0) FROM entries e WHERE e.schedule_id = w.schedule_id)
        AS dependent_jobs,
    (SELECT count(DISTINCT job_id) FROM entries e WHERE e.server_name = w.server_name)
        AS server_scheduled_jobs
FROM windows w
