SELECT e.constraint_id, e.constraint_name,
    child_server AS server_name, child_database AS database_name,
    parent_id AS referenced_object_id, parent_name AS referenced_name,
    child_id AS referencing_object_id, child_name AS referencing_name,
    string_agg(
        '[' || replace(child_name, ']', ']]') || '].[' || replace(c.column_name, ']', ']]') || '] = ['
            || replace(parent_name, ']', ']]') || '].[' || replace(p.column_name, ']', ']]') || ']',
        ', ' ORDER BY key_position
    ) AS constraint_columns
FROM {{edges}} e
JOIN fk_columns k ON k.constraint_id = e.constraint_id
LEFT JOIN catalog_columns c ON c.object_id = child_id AND c.column_id = referencing_column_id
LEFT JOIN catalog_columns p ON p.object_id = parent_id AND p.column_id = referenced_column_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
