SELECT referenced_object_id, referencing_object_id,
    count(DISTINCT constraint_id) AS constraint_count,
    string_agg('[' || replace(column_name, ']', ']]') || ']', ', '
        ORDER BY constraint_id, key_position) AS column_names
FROM fk_columns
LEFT JOIN catalog_columns ON object_id = referenced_object_id AND column_id = referenced_column_id
GROUP BY 1, 2
