WITH placed AS (
    SELECT *, timezone(
        'America/Chicago', timezone('UTC', ordered_at - to_minutes(utc_offset_minutes))
    )::DATE AS base_date
    FROM order_facts
)
SELECT base_date, territory,
    count(*) AS line_count,
    count(*) FILTER (base_date <> ordered_at::DATE) AS moved_lines,
    sum(amount) AS revenue
FROM placed
GROUP BY 1, 2
