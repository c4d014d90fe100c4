SELECT object_id, column_id, object_name, column_name, type_name, user_type_name,
    if(type_name IN ('nchar', 'nvarchar') AND max_length <> -1, max_length // 2, max_length)
        AS column_length,
    num_precision, num_scale, is_nullable, is_identity, is_computed, is_ansi_padded,
    coalesce(default_name, '') AS default_name,
    coalesce(regexp_extract(default_text, '(?s)^.(.*).$', 1), '') AS default_value,
    {{comment_on(column_id)}} AS column_comment
FROM catalog_columns JOIN catalog_objects USING (object_id)
WHERE type_desc = 'USER_TABLE'
