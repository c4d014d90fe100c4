WITH attempts AS (
    SELECT job_id, unnest([step_id, 0]) AS line, step_uid, run_status, ended_at, duration_seconds
    FROM {{log_entries}} JOIN job_steps USING (job_id, step_id)
    WHERE step_id > 0
),
marked AS (
    SELECT *, min(ended_at) OVER own AS first_end, max(ended_at) OVER own AS last_end
    FROM attempts
    WINDOW own AS (PARTITION BY job_id, line)
)
SELECT job_id, line AS step_id,
    count(DISTINCT step_uid) AS step_count,
    count(*) AS execution_count,
    count(*) FILTER (run_status <> 1) AS failed_executions,
    sum(duration_seconds)::BIGINT AS total_seconds,
    if(total_seconds = 0, NULL, {{duration_text(total_seconds)}}) AS total_text,
    (sum(duration_seconds) FILTER (ended_at = first_end))::BIGINT AS first_seconds,
    (sum(duration_seconds) FILTER (ended_at = last_end))::BIGINT AS last_seconds
FROM marked
GROUP BY 1, 2
