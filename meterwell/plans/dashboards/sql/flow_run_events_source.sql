-- with: flow_feed, timed_log_entries, workspaces, clusters
SELECT *, coalesce(completion_ms, queue_ms) AS event_ms, update_id[:6] AS short_update,
    url || '/pipelines/' || pipeline_id || '/updates/' || update_id AS update_link
FROM flow_feed
JOIN (
    SELECT origin.update_id, origin.flow_name,
        last(origin.cluster_id ORDER BY position) AS cluster_id
    FROM timed_log_entries
    WHERE kind = 'flow_progress' AND details.flow_progress IS NOT NULL AND event_ms IS NOT NULL
    GROUP BY ALL
) USING (update_id, flow_name)
LEFT JOIN workspaces USING (workspace_id) LEFT JOIN clusters USING (cluster_id)
