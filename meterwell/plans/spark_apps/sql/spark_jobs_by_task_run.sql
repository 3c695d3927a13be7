-- with: newest_spark_jobs, run_tasks
SELECT app_id, spark_job_id, app_name, j.description, j.duration / 1000 AS duration_seconds,
    j.job_id, task_run_id, t.run_id, t.run_name, t.task.task_key,
    string_split(w.name, '.')[1] AS workspace, c.name AS cluster_name,
    w.url || '/jobs/' || j.job_id || '/runs/' || task_run_id AS task_link
FROM newest_spark_jobs j
LEFT JOIN run_tasks t
    ON t.workspace_id = j.workspace_id AND t.job_id = j.job_id AND t.task.run_id = task_run_id
LEFT JOIN resource_list w ON w.resource_id = j.workspace_id
LEFT JOIN resource_list c ON c.resource_id = j.cluster_id
WHERE j.duration IS NOT NULL AND j.job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, spark_job_id ORDER BY t.run_id, t.entry) = 1
