SELECT instance_id, server_name, job_id, run_status, run_day, started_at, ended_at, duration_seconds,
    CASE WHEN collected_at < DATE '2024-02-15' THEN 1 WHEN collected_at < DATE '2024-03-15' THEN 2
        ELSE 3 END AS load_batch
FROM {{runs}}
