SELECT *, '[' || schema_name || '].[' || object_name || ']' AS qualified_name
FROM catalog_objects
LEFT JOIN (
    SELECT object_id, sum(row_count)::BIGINT AS row_count
    FROM (SELECT object_id, unnest(partition_list, recursive := true) FROM catalog_objects)
    GROUP BY object_id, index_id
    QUALIFY index_id = min(index_id) OVER (PARTITION BY object_id)
) USING (object_id)
WHERE type_desc = 'USER_TABLE'
