WITH edges AS {{edges}}
SELECT constraint_id, 'references' AS direction, child_id AS target_id, child_name AS target_name,
    child_server AS server_name, child_database AS database_name,
    parent_id AS neighbour_id, parent_name AS neighbour_name, constraint_name
FROM edges WHERE child_name IN ('FactShipments', 'DimDay')
UNION ALL
SELECT constraint_id, 'referenced_by', parent_id, parent_name, parent_server, parent_database,
    child_id, child_name, constraint_name
FROM edges WHERE parent_name IN ('FactShipments', 'DimDay')
