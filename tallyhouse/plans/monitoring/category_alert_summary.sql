WITH members AS (
    SELECT category_id, 1 AS jobs, 0 AS alerts, 0 AS occurred FROM agent_jobs
    UNION ALL SELECT category_id, 0, 1, occurrence_count FROM agent_alerts
    UNION ALL SELECT category_id, 0, 0, 0 FROM job_categories
)
SELECT c.category_id, category_name,
    CASE
        WHEN category_class = 1 AND category_name ILIKE 'repl%' THEN 'Replication'
        WHEN category_class = 1 AND category_name = 'Report Server' THEN 'Reports'
        ELSE MAP {1: 'Job', 2: 'Alert', 3: 'Operator'}[category_class]
    END AS class_label,
    MAP {1: 'Local', 2: 'Multiserver', 3: 'None'}[category_type] AS type_label,
    sum(jobs)::BIGINT AS job_count,
    sum(alerts)::BIGINT AS alert_count,
    sum(occurred)::BIGINT AS occurrences
FROM members m LEFT JOIN job_categories c ON c.category_id = m.category_id
GROUP BY 1, 2, 3, 4
