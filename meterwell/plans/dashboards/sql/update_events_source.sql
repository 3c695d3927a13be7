-- with: update_feed, workspaces
SELECT *, coalesce(completion_ms, creation_ms) AS event_ms, update_id[:6] AS short_update,
    url || '/pipelines/' || pipeline_id || '/updates/' || update_id AS update_link
FROM update_feed LEFT JOIN workspaces USING (workspace_id)
