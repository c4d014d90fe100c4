WITH inventory AS {{user_tables}}
SELECT constraint_id, constraint_name, key_columns,
    referencing_object_id, c.qualified_name AS referencing_table, c.row_count AS referencing_rows,
    referenced_object_id, p.qualified_name AS referenced_table, p.row_count AS referenced_rows
FROM {{foreign_keys}}
LEFT JOIN inventory c ON c.object_id = referencing_object_id
LEFT JOIN inventory p ON p.object_id = referenced_object_id
