WITH days AS (
    SELECT calendar_date,
        make_date(year(calendar_date), 3, 14) AS mid_march,
        make_date(year(calendar_date), 11, 7) AS early_november
    FROM {{order_days}}
)
SELECT calendar_date,
    mid_march - dayofweek(mid_march)::INT AS dst_start,
    early_november - dayofweek(early_november)::INT AS dst_end,
    (calendar_date BETWEEN dst_start AND dst_end)::INT AS dst_flag,
    '-06:00' AS standard_offset,
    if(dst_flag = 1, '-05:00', '-06:00') AS effective_offset,
    timezone('UTC', timezone('America/Chicago', calendar_date::TIMESTAMP)) AS utc_lower,
    timezone('UTC', timezone('America/Chicago', (calendar_date + 1)::TIMESTAMP)) AS utc_upper,
    date_diff('hour', utc_lower, utc_upper) AS day_hours
FROM days
