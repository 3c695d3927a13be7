-- with: newest_spark_jobs
WITH events AS (
    SELECT *, unnest(['start', 'complete']) AS event,
        unnest([submission_ms, completion_ms]) AS at_ms
    FROM newest_spark_jobs WHERE submission_ms IS NOT NULL AND NOT bad_completion
)
SELECT app_id, spark_job_id, event, app_name, e.workspace_id, w.name AS workspace_name, cluster_id,
    c.name AS cluster_name, e.name, description, job_group,
    coalesce(array_to_string(job_tags, ','), '') AS job_tags, job_id, task_run_id, pipeline_id,
    flow_id, update_id, if(event = 'complete', status, NULL) AS status, submission_ms,
    if(event = 'complete', COLUMNS('^(completion_ms|duration)$'), NULL),
    if(event = 'complete', COLUMNS('^num_'), NULL)
FROM events e
LEFT JOIN resource_list w ON w.resource_id = e.workspace_id
LEFT JOIN resource_list c ON c.resource_id = e.cluster_id
WHERE at_ms > epoch_ms(TIMESTAMP '2025-03-25')
