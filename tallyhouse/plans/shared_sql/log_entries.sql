SELECT *, started_at::DATE AS run_day, started_at + to_seconds(duration_seconds) AS ended_at
FROM (
    SELECT DISTINCT *,
        {{packed_moment(run_date, run_time)}} AS started_at,
        {{packed_seconds(run_duration)}} AS duration_seconds
    FROM job_history
)
WHERE started_at IS NOT NULL AND duration_seconds IS NOT NULL
