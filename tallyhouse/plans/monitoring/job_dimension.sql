WITH jobs AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY job_name, job_id) AS job_order
    FROM agent_jobs
),
entries AS (
    SELECT job_id, unnest(targets) AS t, generate_subscripts(targets, 1) AS place FROM agent_jobs
)
SELECT job_id, coalesce(place, 0) AS target_number, server_name, job_name, category_name,
    coalesce(owner_name, 'Unknown') AS job_owner,
    enabled <> 0 AS is_enabled,
    job_order,
    t.target_server,
    {{packed_day(t.last_run_date)}} AS last_run_day,
    {{packed_moment(t.last_run_date, t.last_run_time)}} AS last_run_at,
    {{packed_seconds(t.last_run_duration)}} AS last_run_seconds,
    coalesce(t.last_run_outcome, 0) AS last_run_outcome,
    t.last_run_outcome IS NOT DISTINCT FROM 1 AS succeeded,
    t.last_outcome_message
FROM jobs LEFT JOIN entries USING (job_id) LEFT JOIN job_categories USING (category_id)
