WITH sized AS (
    SELECT server_name, database_name,
        count(*) FILTER (type_desc = 'USER_TABLE') AS table_count,
        count(*) FILTER (type_desc = 'VIEW') AS view_count,
        coalesce(sum(list_sum([p.row_count FOR p IN partition_list IF p.index_id IN (0, 1)]))
            FILTER (type_desc = 'USER_TABLE'), 0)::BIGINT AS stored_rows
    FROM catalog_objects
    GROUP BY 1, 2
),
consumed AS (
    SELECT *,
        (SELECT count(DISTINCT constraint_id)
            FROM fk_columns JOIN catalog_objects o ON object_id = referencing_object_id
            WHERE o.server_name = d.server_name AND o.database_name = d.database_name) AS foreign_keys,
        (SELECT count(*) FROM report_registry r
            WHERE r.server_name = d.server_name AND r.database_name = d.database_name) AS report_count
    FROM sized d
),
attempts AS (SELECT * FROM {{log_entries}} JOIN job_steps USING (job_id, step_id) WHERE step_id > 0)
SELECT consumed.*,
    count(instance_id) AS step_runs,
    count(*) FILTER (run_status <> 1) AS failed_step_runs,
    coalesce(sum(duration_seconds), 0)::BIGINT AS step_seconds
FROM consumed LEFT JOIN attempts USING (server_name, database_name)
GROUP BY ALL
