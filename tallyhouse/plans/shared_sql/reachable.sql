WITH RECURSIVE edges AS {{edges}},
reach(start_id, end_id) AS (
    SELECT object_id, object_id FROM {{nodes}}
    UNION
    SELECT start_id, parent_id FROM reach JOIN edges ON child_id = end_id
)
SELECT * FROM reach
