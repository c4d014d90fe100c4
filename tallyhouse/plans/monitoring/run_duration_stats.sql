WITH grouped_runs AS (SELECT job_id, run_status, duration_seconds FROM {{runs}})
SELECT * FROM {{duration_stats(grouped_runs)}}
