-- with: spark_job_feed, workspaces
SELECT e.*, coalesce(completion_ms, submission_ms) AS event_ms, workspace,
    url || '/jobs/' || job_id || '/runs/' || task_run_id AS task_link
FROM spark_job_feed e LEFT JOIN workspaces USING (workspace_id)
