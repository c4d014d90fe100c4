WITH RECURSIVE edges AS {{edges}},
reached(report_id, object_id, depth, seed_id, via) USING KEY (report_id, object_id) AS (
    SELECT DISTINCT report_id, object_id, 0, object_id, NULL::BIGINT FROM {{resolved_uses}}
    UNION ALL
    SELECT r.report_id, parent_id, r.depth + 1, min(r.seed_id), min(child_id)
    FROM reached r
    JOIN edges ON child_id = r.object_id
    ANTI JOIN recurring.reached seen ON seen.report_id = r.report_id AND seen.object_id = parent_id
    GROUP BY ALL
)
SELECT report_id, object_id, report_name, object_name, depth, seed_id, via AS child_id
FROM reached
JOIN report_registry USING (report_id)
JOIN catalog_objects USING (object_id)
