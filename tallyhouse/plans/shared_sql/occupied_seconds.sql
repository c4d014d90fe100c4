SELECT server_name, moment, count(*) AS running
FROM (
    SELECT server_name, unnest(generate_series(started_at, ended_at, INTERVAL 1 SECOND)) AS moment
    FROM {{runs}}
)
GROUP BY ALL
