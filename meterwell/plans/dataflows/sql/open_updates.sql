-- with: folded_updates
SELECT update_id, u.workspace_id, string_split(w.name, '.')[1] AS workspace, pipeline_id,
    pipeline_name, left(update_id, 6) AS short_update, creation_ms, status AS state,
    w.url || '/pipelines/' || pipeline_id || '/updates/' || update_id AS update_link
FROM folded_updates u LEFT JOIN resource_list w ON w.resource_id = u.workspace_id
WHERE horizon = 'all' AND creation_ms IS NOT NULL AND completion_ms IS NULL
