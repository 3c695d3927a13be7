-- with: newest_runs, run_tasks
WITH seen AS (
    SELECT workspace_id, state AS run, NULL AS task FROM newest_runs WHERE NOT was_reported
    UNION ALL SELECT workspace_id, NULL, task.state FROM run_tasks WHERE NOT was_reported
    UNION ALL SELECT workspace_id, NULL, NULL FROM job_runs
    UNION ALL SELECT resource_id, NULL, NULL FROM resource_list WHERE kind = 'workspace'
)
SELECT workspace_id,
    count(*) FILTER (run = 'BLOCKED') AS blocked_runs,
    count(*) FILTER (run = 'WAITING') AS waiting_runs,
    count(*) FILTER (run = 'PENDING') AS pending_runs,
    count(*) FILTER (run = 'QUEUED') AS queued_runs,
    count(*) FILTER (run = 'RUNNING') AS running_runs,
    count(*) FILTER (run = 'TERMINATING') AS terminating_runs,
    count(*) FILTER (task = 'BLOCKED') AS blocked_tasks,
    count(*) FILTER (task = 'WAITING') AS waiting_tasks,
    count(*) FILTER (task = 'PENDING') AS pending_tasks,
    count(*) FILTER (task = 'QUEUED') AS queued_tasks,
    count(*) FILTER (task = 'RUNNING') AS running_tasks,
    count(*) FILTER (task = 'TERMINATING') AS terminating_tasks
FROM seen
GROUP BY workspace_id
