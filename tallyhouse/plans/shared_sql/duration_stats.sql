WITH figures AS (
    SELECT * EXCLUDE (run_status, duration_seconds),
        count(*) AS run_count,
        count(*) FILTER (run_status <> 1) AS failed_runs,
        sum(duration_seconds)::BIGINT AS total_seconds,
        avg(duration_seconds) AS mean_seconds,
        min(duration_seconds) AS min_seconds,
        max(duration_seconds) AS max_seconds,
        (sum(duration_seconds)::BIGINT + count(*) - 1) // count(*) AS whole_mean
    FROM $1
    GROUP BY ALL
)
SELECT * EXCLUDE (whole_mean),
    if(total_seconds = 0, NULL, {{duration_text(total_seconds)}}) AS total_text,
    if(whole_mean = 0, NULL, {{duration_text(whole_mean)}}) AS mean_text,
    if(min_seconds = 0, NULL, {{duration_text(min_seconds)}}) AS min_text,
    if(max_seconds = 0, NULL, {{duration_text(max_seconds)}}) AS max_text
FROM figures
