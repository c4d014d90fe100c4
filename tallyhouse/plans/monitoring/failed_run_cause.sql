WITH failures AS (SELECT * FROM {{log_entries}} WHERE run_status <> 1)
SELECT run.instance_id, run.server_name, run.job_id, run.run_status, run.started_at,
    count(attempt.instance_id) OVER (PARTITION BY run.instance_id) AS failed_attempts,
    attempt.instance_id AS cause_instance_id,
    attempt.step_id AS cause_step_id,
    step.step_name AS cause_step_name,
    attempt.message AS cause_message
FROM failures run
LEFT JOIN failures attempt ON attempt.server_name = run.server_name AND attempt.job_id = run.job_id
    AND attempt.step_id > 0 AND attempt.started_at BETWEEN run.started_at AND run.ended_at
LEFT JOIN job_steps step ON step.job_id = attempt.job_id AND step.step_id = attempt.step_id
WHERE run.step_id = 0
QUALIFY row_number() OVER (
    PARTITION BY run.instance_id ORDER BY attempt.started_at DESC, attempt.instance_id DESC
) = 1
