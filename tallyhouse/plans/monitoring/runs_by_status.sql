SELECT run_day, category_name, run_status,
    MAP {0: 'Failed', 1: 'Succeeded', 2: 'Retry', 3: 'Canceled', 4: 'Running'}[run_status]
        AS status_label,
    count(*) AS run_count,
    count(DISTINCT job_id) AS job_count,
    sum(duration_seconds)::BIGINT AS run_seconds
FROM {{runs}} LEFT JOIN agent_jobs USING (job_id) LEFT JOIN job_categories USING (category_id)
GROUP BY 1, 2, 3
