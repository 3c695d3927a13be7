-- with: update_state_summary, workspaces
SELECT *, 0 AS event_ms FROM update_state_summary LEFT JOIN workspaces USING (workspace_id)
