-- with: spark_event_log_fields, workspaces, clusters
SELECT *, epoch_ms(collected_at) AS event_ms
FROM spark_event_log_fields NATURAL JOIN (SELECT DISTINCT * FROM log_lines)
LEFT JOIN workspaces USING (workspace_id) LEFT JOIN clusters USING (cluster_id)
