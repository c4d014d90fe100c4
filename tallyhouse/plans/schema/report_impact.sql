SELECT constraint_id, report_id, use_number, parent_id, child_id, parent_name, child_name,
    constraint_name, report_name, used_for
FROM {{edges}} JOIN {{resolved_uses}} ON object_id = child_id
