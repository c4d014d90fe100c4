WITH starts AS (
    SELECT job_id, {{packed_moment(run_date, run_time)}} AS started_at, started_at::DATE AS run_day
    FROM job_history
    WHERE step_id = 0
),
days AS (
    SELECT calendar_date AS due_day FROM {{days_of(starts, run_day)}}
    WHERE calendar_date < (SELECT max(run_day) FROM starts)
),
whole_months AS (
    SELECT DISTINCT unnest(
        generate_series(date_trunc('month', due_day), last_day(due_day), INTERVAL 1 DAY)
    )::DATE AS day
    FROM days
),
places AS (
    SELECT day, kind,
        row_number() OVER (PARTITION BY last_day(day), kind ORDER BY day) AS from_start,
        row_number() OVER (PARTITION BY last_day(day), kind ORDER BY day DESC) AS from_end
    FROM (
        SELECT day, unnest([dayofweek(day) + 1, 8, if(isodow(day) <= 5, 9, 10)]) AS kind
        FROM whole_months
    )
),
due AS (
    SELECT schedule_id, attached_jobs, due_day,
        due_day + {{packed_clock(active_start_time)}}::TIME AS opens,
        due_day + {{packed_clock(active_end_time)}}::TIME AS closes,
        freq_subday_interval::BIGINT
            * CASE freq_subday_type WHEN 2 THEN 1 WHEN 4 THEN 60 WHEN 8 THEN 3600 END AS step
    FROM agent_schedules JOIN days ON true
    WHERE enabled != 0 AND (
        freq_type = 4 AND freq_interval = 1
        OR freq_recurrence_factor = 1 AND (
            freq_type = 8 AND freq_interval & (1 << dayofweek(due_day)) != 0
            OR freq_type = 16 AND freq_interval = day(due_day)
            OR freq_type = 32 AND EXISTS (
                FROM places
                WHERE day = due_day AND kind = freq_interval AND (
                    freq_relative_interval = [1, 2, 4, 8][from_start]
                    OR freq_relative_interval = 16 AND from_end = 1
                )
            )
        )
    )
),
planned AS (
    SELECT *, coalesce(
        lead(since) OVER (PARTITION BY schedule_id, due_day ORDER BY since), due_day + 1
    ) AS until
    FROM (
        SELECT schedule_id, due_day, unnest(generate_series(
            opens, greatest(opens, closes), to_seconds(if(step > 0, least(step, 86400), 86400))
        )) AS since
        FROM due
        WHERE opens IS NOT NULL AND closes IS NOT NULL
    )
),
attached AS (
    SELECT DISTINCT schedule_id, entry.job_id AS job_id
    FROM (SELECT schedule_id, unnest(attached_jobs) AS entry FROM agent_schedules)
    WHERE entry.job_id IN (SELECT job_id FROM agent_jobs WHERE enabled != 0)
)
SELECT schedule_id, p.job_id, due_day, count(*) AS planned_starts,
    count(*) FILTER (started_at IS NULL OR started_at >= until) AS missed_starts
FROM (SELECT * FROM planned JOIN attached USING (schedule_id)) p
ASOF LEFT JOIN starts s ON s.job_id = p.job_id AND since <= started_at
GROUP BY ALL
