SELECT alert_id, server_name, alert_name, event_source, category_id, job_id, severity, enabled,
    occurrence_count, database_name, performance_condition,
    {{packed_day(last_occurrence_date)}} AS last_occurrence_day,
    {{packed_moment(last_occurrence_date, last_occurrence_time)}} AS last_occurrence_at,
    strftime(last_occurrence_at, '%H:%M:%S') AS last_occurrence_clock,
    {{packed_day(last_response_date)}} AS last_response_day,
    {{packed_moment(last_response_date, last_response_time)}} AS last_response_at,
    strftime(last_response_at, '%H:%M:%S') AS last_response_clock,
    {{packed_day(count_reset_date)}} AS count_reset_day,
    {{packed_moment(count_reset_date, count_reset_time)}} AS count_reset_at,
    strftime(count_reset_at, '%H:%M:%S') AS count_reset_clock
FROM agent_alerts
