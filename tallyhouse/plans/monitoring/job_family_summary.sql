WITH jobs AS (
    SELECT server_name,
        if(category_name = 'Report Server', category_name,
            split_part(replace(job_name, '-', '_'), '_', 1)) AS job_prefix,
        job_id IN (SELECT unnest(attached_jobs).job_id FROM agent_schedules) AS is_scheduled,
        list_sum([{{packed_seconds(t.last_run_duration)}} FOR t IN targets]) AS seconds
    FROM agent_jobs LEFT JOIN job_categories USING (category_id)
)
SELECT server_name, job_prefix,
    count(*) AS job_count,
    count(*) FILTER (is_scheduled) AS scheduled_jobs,
    coalesce(sum(seconds), 0)::BIGINT AS last_run_seconds,
    {{duration_text(last_run_seconds)}} AS last_run_text
FROM jobs
GROUP BY 1, 2
