WITH entries AS {{log_entries}},
runs AS (SELECT * FROM entries WHERE step_id = 0),
attached AS (SELECT schedule_id, unnest(attached_jobs).job_id AS job_id FROM agent_schedules),
ids AS (SELECT job_id AS id FROM agent_jobs UNION SELECT job_id FROM runs)
SELECT id AS job_id, job_name, category_name,
    (SELECT count(*) FROM job_steps s WHERE s.job_id = id) AS step_count,
    (SELECT count(*) FROM agent_alerts a WHERE a.job_id = id) AS alert_count,
    (SELECT count(DISTINCT schedule_id) FROM attached a WHERE a.job_id = id) AS schedule_count,
    (SELECT count(*) FROM runs r WHERE r.job_id = id) AS run_count,
    (SELECT count(*) FROM runs r WHERE r.job_id = id AND run_status <> 1) AS failed_runs,
    (SELECT count(*) FROM entries e JOIN job_steps USING (job_id, step_id)
        WHERE e.job_id = id AND e.step_id > 0) AS step_run_count,
    (SELECT sum(duration_seconds)::BIGINT FROM runs r WHERE r.job_id = id) AS run_seconds,
    (SELECT min(run_day) FROM runs r WHERE r.job_id = id) AS first_run_day,
    (SELECT max(run_day) FROM runs r WHERE r.job_id = id) AS last_run_day,
    TIMESTAMP '2024-03-20 12:00:00' AS refreshed_utc,
    TIMESTAMP '2024-03-20 06:00:00' AS refreshed_local
FROM ids LEFT JOIN agent_jobs j ON j.job_id = id LEFT JOIN job_categories USING (category_id)
