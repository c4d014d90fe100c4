SELECT object_id, server_name, database_name, schema_name, object_name, qualified_name,
    if(contains(object_name, '_'), string_split(object_name, '_')[-1], NULL) AS table_suffix,
    create_date, modify_date, row_count,
    {{comment_on(0)}} AS table_comment,
    (SELECT count(*) FROM catalog_columns c WHERE c.object_id = t.object_id) AS column_count,
    (SELECT count(DISTINCT constraint_id) FROM fk_columns WHERE referencing_object_id = t.object_id)
        AS outgoing_keys,
    (SELECT count(DISTINCT constraint_id) FROM fk_columns WHERE referenced_object_id = t.object_id)
        AS incoming_keys
FROM {{user_tables}} t
