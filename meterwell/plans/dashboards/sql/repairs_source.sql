-- with: run_repair_cost, workspaces
SELECT *
FROM run_repair_cost LEFT JOIN workspaces USING (workspace_id)
JOIN (
    SELECT workspace_id, job_id, run_id, epoch_ms(max(period_end_time)::DATE) AS event_ms
    FROM job_run_timeline GROUP BY ALL
) USING (workspace_id, job_id, run_id)
