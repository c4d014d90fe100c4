SELECT instance_id, server_name, job_id, step_id, step_uid, step_name, run_status,
    started_at, ended_at, duration_seconds
FROM {{log_entries}} JOIN job_steps USING (job_id, step_id)
WHERE step_id > 0
