SELECT report_id, report_name, use_number::INT AS use_number, entry.used_for AS used_for,
    object_id, schema_name, object_name
FROM (
    SELECT *, unnest(uses) AS entry, generate_subscripts(uses, 1) AS use_number FROM report_registry
) r
JOIN {{nodes}} n ON n.server_name = r.server_name AND n.database_name = r.database_name
    AND lower(n.object_name) = lower(entry.table_name)
QUALIFY count(*) OVER (PARTITION BY report_id, use_number) = 1
