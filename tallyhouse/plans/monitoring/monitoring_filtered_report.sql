WITH categories AS (
    SELECT * FROM job_categories WHERE category_name IN ('Warehouse Loads', 'Unsorted')
),
jobs AS (SELECT job_id, category_name FROM agent_jobs JOIN categories USING (category_id)),
dated AS (
    SELECT server_name, job_id, run_day AS day, if(step_id = 0, 'run', 'step') AS kind,
        run_status, duration_seconds
    FROM {{log_entries}} e
    WHERE hour(started_at) < 7 AND (step_id = 0 OR step_id > 0 AND EXISTS (
        FROM job_steps s WHERE s.job_id = e.job_id AND s.step_id = e.step_id
    ))
    UNION ALL
    SELECT server_name, entry.job_id, {{packed_day(entry.next_run_date)}}, 'next', NULL, NULL
    FROM (SELECT server_name, unnest(attached_jobs) AS entry FROM agent_schedules)
),
passing AS (
    SELECT server_name, category_name, kind, run_status, duration_seconds
    FROM dated JOIN jobs USING (job_id)
    WHERE year(day) = 2024 AND month(day) = 3 AND isodow(day) <= 5
    UNION ALL
    SELECT server_name, category_name, 'alert', NULL, NULL
    FROM agent_alerts JOIN categories USING (category_id)
)
SELECT server_name, category_name,
    count(*) FILTER (kind = 'run') AS run_count,
    count(*) FILTER (kind = 'run' AND run_status != 1) AS failed_runs,
    (sum(duration_seconds) FILTER (kind = 'run'))::BIGINT AS run_seconds,
    count(*) FILTER (kind = 'step') AS step_run_count,
    count(*) FILTER (kind = 'step' AND run_status != 1) AS failed_step_runs,
    count(*) FILTER (kind = 'next') AS next_run_count,
    count(*) FILTER (kind = 'alert') AS alert_count
FROM passing
GROUP BY ALL
