-- with: priced_usage, current_jobs, workspaces
SELECT epoch_ms(usage_date) AS event_ms, workspace_id, workspace_name, job_id, name AS job_name,
    run_as, list_cost
FROM priced_usage
LEFT JOIN current_jobs USING (workspace_id, job_id) LEFT JOIN workspaces USING (workspace_id)
WHERE contains(sku_name, 'JOBS') AND covers > 0
