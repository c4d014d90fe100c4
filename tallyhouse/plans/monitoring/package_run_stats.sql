WITH executions AS (
    SELECT package_server, package_folder, package_name, run_status, duration_seconds
    FROM {{log_entries}} JOIN {{packages}} USING (job_id, step_id)
    WHERE step_id > 0
)
SELECT * FROM {{duration_stats(executions)}}
