WITH jobs AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY job_name, job_id) AS job_order
    FROM agent_jobs
)
SELECT step_uid, job_id, step_id, server_name, job_name, job_order,
    row_number() OVER (PARTITION BY server_name ORDER BY job_order, step_id) AS step_order,
    step_name || ' (' || job_order || ')' AS step_label,
    subsystem, database_name, retry_attempts, retry_interval, last_run_outcome,
    {{packed_seconds(last_run_duration)}} AS last_run_seconds,
    (last_run_seconds + 31) // 60 AS last_run_minutes,
    if(last_run_outcome = 1, {{packed_moment(last_run_date, last_run_time)}}, NULL) AS last_run_at
FROM job_steps JOIN jobs USING (job_id)
