-- with: job_failure_cost, workspaces
SELECT *, epoch_ms(usage_date) AS event_ms
FROM job_failure_cost LEFT JOIN workspaces USING (workspace_id)
