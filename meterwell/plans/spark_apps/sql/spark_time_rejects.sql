-- with: newest_spark_jobs, newest_stages, stage_tasks
SELECT entity, app_id, spark_job_id, stage_id, attempt_id, task_id, field, raw_value
FROM (
    SELECT 'job' AS entity, app_id, spark_job_id,
        if(submission_ms IS NULL, 'submission_time', 'completion_time') AS field,
        if(submission_ms IS NULL, submission_time, completion_time) AS raw_value
    FROM newest_spark_jobs WHERE submission_ms IS NULL OR bad_completion
    UNION ALL BY NAME
    SELECT 'stage' AS entity, app_id, stage_id, attempt_id,
        if(first_task_launched_ms IS NULL, 'first_task_launched_time', 'completion_time') AS field,
        if(first_task_launched_ms IS NULL, first_task_launched_time, completion_time) AS raw_value
    FROM newest_stages
    WHERE NOT skipped AND first_task_launched_time != ''
        AND (first_task_launched_ms IS NULL OR bad_completion)
    UNION ALL BY NAME
    SELECT 'task' AS entity, app_id, stage_id, attempt_id, task.task_id, 'launch_time' AS field,
        task.launch_time AS raw_value
    FROM stage_tasks
    WHERE NOT skipped AND first_task_launched_ms IS NOT NULL AND NOT bad_completion
        AND launch_ms IS NULL AND task.launch_time != ''
)
