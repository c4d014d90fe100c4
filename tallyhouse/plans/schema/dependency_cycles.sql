SELECT object_id, server_name, database_name, object_name, unit AS cycle_id, unit_size AS cycle_size
FROM {{nodes}} JOIN {{cycle_units}} USING (object_id)
WHERE unit_size > 1
