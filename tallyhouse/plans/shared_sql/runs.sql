SELECT * FROM {{log_entries}} WHERE step_id = 0
