SELECT step_uid, job_id, step_id, package_folder, package_name, package_server FROM {{packages}}
