WITH marked AS (
    SELECT *, min(ended_at) OVER job AS first_end, max(ended_at) OVER job AS last_end
    FROM {{runs}}
    WINDOW job AS (PARTITION BY server_name, job_id)
)
SELECT server_name, job_id, first_end, last_end,
    (sum(duration_seconds) FILTER (ended_at = first_end))::BIGINT AS first_seconds,
    (sum(duration_seconds) FILTER (ended_at = last_end))::BIGINT AS last_seconds,
    if(first_seconds = 0, 0, (last_seconds - first_seconds) / first_seconds) AS change_ratio
FROM marked
GROUP BY 1, 2, 3, 4
