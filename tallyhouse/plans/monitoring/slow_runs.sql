SELECT instance_id, server_name, job_id, started_at, duration_seconds,
    median(duration_seconds) OVER (PARTITION BY job_id) AS median_seconds,
    duration_seconds / nullif(median_seconds, 0) AS slowdown
FROM {{runs}}
WHERE run_status = 1
QUALIFY duration_seconds > 2 * median_seconds
