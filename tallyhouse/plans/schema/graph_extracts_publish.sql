SELECT report_id, coalesce(use_number, 0) AS use_number, r.report_name,
    coalesce(report_type, 'SSRS') AS report_type,
    object_id, schema_name, object_name, used_for,
    coalesce(len(uses), 0) - count(object_id) OVER (PARTITION BY report_id) AS unresolved_uses
FROM report_registry r LEFT JOIN {{resolved_uses}} USING (report_id)
