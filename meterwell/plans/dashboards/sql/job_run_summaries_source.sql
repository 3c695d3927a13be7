-- with: newest_runs, workspaces
SELECT 0 AS event_ms, workspace, count(*) FILTER (state = 'RUNNING') AS running_runs,
    coalesce(sum(len([1 FOR task IN tasks IF task.state = 'BLOCKED']))
        FILTER (state IS DISTINCT FROM 'TERMINATED'), 0) AS blocked_tasks
FROM (
    FROM newest_runs
    UNION ALL BY NAME SELECT resource_id AS workspace_id FROM resource_list WHERE kind = 'workspace'
)
LEFT JOIN workspaces USING (workspace_id)
GROUP BY workspace_id, workspace
