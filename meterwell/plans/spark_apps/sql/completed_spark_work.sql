-- with: newest_spark_jobs, newest_stages, stage_tasks
SELECT 'job' AS entity, app_id, app_name, description, spark_job_id, NULL AS stage_id,
    NULL AS attempt_id, NULL AS task_id, submission_ms AS start_ms, duration, status
FROM newest_spark_jobs WHERE duration IS NOT NULL
UNION ALL
SELECT 'stage', app_id, app_name, description, NULL, stage_id, attempt_id, NULL,
    first_task_launched_ms, duration, status
FROM newest_stages WHERE duration IS NOT NULL AND NOT skipped
UNION ALL
SELECT 'task', app_id, app_name, description, NULL, stage_id, attempt_id, task.task_id, launch_ms,
    coalesce(task.duration, 0), lower(task.status)
FROM stage_tasks WHERE task_end_ms IS NOT NULL
