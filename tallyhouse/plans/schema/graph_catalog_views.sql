SELECT 'foreign_key' AS link_kind, parent_id AS source_id, child_id AS target_id,
    parent_name AS source_name, p.type_desc AS source_type,
    child_name AS target_name, c.type_desc AS target_type, count(*) AS weight
FROM {{edges}}
JOIN catalog_objects p ON p.object_id = parent_id
JOIN catalog_objects c ON c.object_id = child_id
GROUP BY ALL
UNION ALL
SELECT 'report_use', report_id, object_id, r.report_name, coalesce(r.report_type, 'SSRS'),
    o.object_name, o.type_desc, count(*)
FROM {{resolved_uses}}
JOIN report_registry r USING (report_id)
JOIN catalog_objects o USING (object_id)
GROUP BY ALL
