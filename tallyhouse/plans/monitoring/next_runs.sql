WITH entries AS (
    SELECT *, unnest(attached_jobs) AS entry, generate_subscripts(attached_jobs, 1) AS entry_number
    FROM agent_schedules
)
SELECT schedule_id, entry_number, e.server_name, schedule_name, entry.job_id, job_name,
    entry.next_run_date AS next_run_date_key,
    {{packed_day(entry.next_run_date)}} AS next_run_day,
    {{packed_moment(entry.next_run_date, entry.next_run_time)}} AS next_run_at
FROM entries e LEFT JOIN agent_jobs j ON j.job_id = entry.job_id
