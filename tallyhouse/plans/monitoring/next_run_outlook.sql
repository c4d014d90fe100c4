WITH entries AS (
    SELECT server_name, unnest(attached_jobs) AS entry FROM agent_schedules WHERE enabled != 0
),
usual AS (SELECT job_id, ceil(avg(duration_seconds))::BIGINT AS seconds FROM {{runs}} GROUP BY 1),
bookings AS (
    SELECT DISTINCT e.server_name, j.job_id,
        {{packed_moment(entry.next_run_date, entry.next_run_time)}} AS next_run_at,
        job_name,
        seconds AS expected_seconds,
        next_run_at + to_seconds(coalesce(seconds, 0)) AS expected_end
    FROM entries e
    JOIN agent_jobs j ON j.job_id = entry.job_id AND j.enabled != 0
    LEFT JOIN usual u ON u.job_id = j.job_id
    WHERE next_run_at IS NOT NULL
),
loads AS (
    SELECT server_name, moment, count(*) AS running
    FROM (SELECT DISTINCT server_name, next_run_at AS moment FROM bookings)
    JOIN bookings USING (server_name)
    WHERE moment BETWEEN next_run_at AND expected_end
    GROUP BY ALL
)
SELECT *,
    (
        SELECT count(*) - 1 FROM bookings o
        WHERE o.server_name = b.server_name
            AND o.next_run_at <= b.expected_end AND b.next_run_at <= o.expected_end
    ) AS overlapping_bookings,
    (
        SELECT max(running) FROM loads l
        WHERE l.server_name = b.server_name AND moment BETWEEN b.next_run_at AND b.expected_end
    ) AS peak_running
FROM bookings b
