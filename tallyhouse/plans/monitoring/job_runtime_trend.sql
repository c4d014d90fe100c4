WITH daily AS (
    SELECT job_id, run_day, sum(duration_seconds)::BIGINT AS seconds,
        {{months_back(run_day, 1)}} AS month_ago
    FROM {{runs}}
    GROUP BY 1, 2
)
SELECT own.job_id, own.run_day, own.seconds AS run_seconds,
    (sum(other.seconds) FILTER (
        other.run_day BETWEEN date_trunc('month', own.run_day) AND own.run_day
    ))::BIGINT AS seconds_mtd,
    (sum(other.seconds) FILTER (
        other.run_day BETWEEN date_trunc('month', own.month_ago) AND own.month_ago
    ))::BIGINT AS seconds_pmtd,
    avg(other.seconds) FILTER (own.run_day - other.run_day BETWEEN 0 AND 29) AS average_30
FROM daily own JOIN daily other USING (job_id)
GROUP BY 1, 2, 3
