WITH RECURSIVE nodes AS {{nodes}},
hops AS (
    SELECT * FROM {{edges}}
    WHERE child_name <> parent_name AND child_server = parent_server
        AND child_database = parent_database
),
walked(object_id, child_name, depth, walks) AS (
    SELECT object_id, NULL::VARCHAR, 0, 1::HUGEINT FROM nodes
    UNION ALL
    SELECT parent_id, hops.child_name, depth + 1, least(sum(walks), 1::HUGEINT << 63)
    FROM walked JOIN hops ON child_id = object_id
    WHERE depth <= 500
    GROUP BY 1, 2, 3
)
SELECT object_id, object_name, child_name, try_cast(sum(walks) AS BIGINT) AS walks
FROM walked JOIN nodes USING (object_id)
GROUP BY object_id, object_name, child_name, server_name, database_name
QUALIFY max(max(depth)) OVER (PARTITION BY server_name, database_name) <= 500
