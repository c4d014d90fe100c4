WITH edges AS {{edges}}
SELECT a.constraint_id AS first_constraint_id, b.constraint_id AS second_constraint_id,
    a.constraint_name AS first_constraint_name, b.constraint_name AS second_constraint_name,
    a.parent_id, a.child_id, b.child_id AS grandchild_id,
    a.parent_name, a.child_name, b.child_name AS grandchild_name
FROM edges a JOIN edges b ON b.parent_id = a.child_id
