SELECT n.object_id, n.object_name,
    count(DISTINCT start_id) - 1 AS dependent_tables,
    count(DISTINCT report_id) FILTER (start_id = end_id) AS direct_reports,
    count(DISTINCT report_id) AS affected_reports
FROM {{nodes}} n
JOIN {{reachable}} ON end_id = n.object_id
LEFT JOIN {{resolved_uses}} u ON u.object_id = start_id
GROUP BY 1, 2
