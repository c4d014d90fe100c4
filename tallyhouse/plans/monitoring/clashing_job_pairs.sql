WITH runs AS {{runs}}
SELECT a.server_name, a.job_id AS job_id_a, b.job_id AS job_id_b,
    count(*) AS clash_count,
    sum(
        date_diff('second', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at)) + 1
    )::BIGINT AS shared_seconds,
    max(least(a.ended_at, b.ended_at)) AS last_clash_at
FROM runs a
JOIN runs b ON a.server_name = b.server_name AND a.job_id < b.job_id
    AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
GROUP BY 1, 2, 3
