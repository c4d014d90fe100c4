SELECT constraint_id, constraint_name,
    c.object_id AS child_id, c.object_name AS child_name,
    c.server_name AS child_server, c.database_name AS child_database,
    p.object_id AS parent_id, p.object_name AS parent_name,
    p.server_name AS parent_server, p.database_name AS parent_database
FROM {{foreign_keys}} k
JOIN {{nodes}} c ON c.object_id = k.referencing_object_id
JOIN {{nodes}} p ON p.object_id = k.referenced_object_id
