-- with: cost_per_job_run, workspaces
SELECT *, epoch_ms(usage_date) AS event_ms
FROM cost_per_job_run LEFT JOIN workspaces USING (workspace_id)
