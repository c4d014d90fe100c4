WITH sized AS (
    SELECT *,
        [p.row_count FOR p IN partition_list IF p.index_id IN (0, 1)] AS counts,
        [i.index_type FOR i IN index_list] AS kinds
    FROM catalog_objects WHERE type_desc = 'USER_TABLE' AND NOT is_system
)
SELECT object_id,
    unnest([20240319, 20240320]) AS snapshot_date_key,
    unnest([500, 63015]) AS snapshot_time_key,
    server_name, database_name, schema_name, object_name,
    list_sum(counts)::BIGINT AS row_count,
    CASE WHEN list_contains(kinds, 0) THEN 'Heap' WHEN list_contains(kinds, 1) THEN 'Clustered' END
        AS table_type,
    if(len(kinds) > 0, len([k FOR k IN kinds IF k <> 0]), NULL) AS index_count
FROM sized
WHERE len(counts) > 0
