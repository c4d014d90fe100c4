WITH children(link, parent_table, key) AS (
    SELECT 'history_job', 'jobs', job_id FROM job_history
    UNION ALL SELECT 'step_job', 'jobs', job_id FROM job_steps
    UNION ALL SELECT 'schedule_job', 'jobs', unnest(attached_jobs).job_id FROM agent_schedules
    UNION ALL SELECT 'history_step', 'steps', step_id || ':' || job_id FROM job_history WHERE step_id > 0
    UNION ALL SELECT 'job_category', 'categories', category_id::VARCHAR FROM agent_jobs
    UNION ALL SELECT 'alert_category', 'categories', category_id::VARCHAR FROM agent_alerts
    UNION ALL SELECT 'column_object', 'objects', object_id::VARCHAR FROM catalog_columns
    UNION ALL SELECT 'key_referencing', 'objects', referencing_object_id::VARCHAR FROM fk_columns
    UNION ALL SELECT 'key_referenced', 'objects', referenced_object_id::VARCHAR FROM fk_columns
),
parents(parent_table, key) AS (
    SELECT 'jobs', job_id FROM agent_jobs
    UNION ALL SELECT 'steps', step_id || ':' || job_id FROM job_steps
    UNION ALL SELECT 'categories', category_id::VARCHAR FROM job_categories
    UNION ALL SELECT 'objects', object_id::VARCHAR FROM catalog_objects
),
orphans AS (SELECT * FROM children ANTI JOIN parents USING (parent_table, key))
SELECT l.link,
    (SELECT count(*) FROM children c WHERE c.link = l.link) AS child_rows,
    (SELECT count(*) FROM orphans o WHERE o.link = l.link) AS orphan_rows,
    (SELECT count(DISTINCT key) FROM orphans o WHERE o.link = l.link) AS orphan_keys,
    (SELECT count(*) FROM parents p WHERE p.parent_table = l.parent_table AND NOT EXISTS (
        SELECT 1 FROM children c WHERE c.link = l.link AND c.key = p.key
    )) AS unused_parents
FROM (VALUES
    ('history_job', 'jobs'), ('step_job', 'jobs'), ('schedule_job', 'jobs'), ('history_step', 'steps'),
    ('job_category', 'categories'), ('alert_category', 'categories'), ('column_object', 'objects'),
    ('key_referencing', 'objects'), ('key_referenced', 'objects')
) l(link, parent_table)
