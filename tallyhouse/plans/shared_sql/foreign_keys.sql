SELECT *, count(*) OVER (PARTITION BY constraint_id) AS key_columns
FROM fk_columns
QUALIFY key_position = min(key_position) OVER (PARTITION BY constraint_id)
