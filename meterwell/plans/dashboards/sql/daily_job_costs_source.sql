-- with: cost_per_job, workspaces
SELECT *, epoch_ms(usage_date) AS event_ms
FROM cost_per_job LEFT JOIN workspaces USING (workspace_id)
