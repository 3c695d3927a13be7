-- with: cluster_log_table, workspaces
SELECT *, epoch_ms(coalesce(log_time, collected_at)) AS event_ms,
    if(log_type LIKE 'executor-%', string_split(file_path, '/')[-3], NULL) AS app_id
FROM cluster_log_table
NATURAL JOIN (SELECT DISTINCT cluster_id, hostname, file_path, line_no, collected_at FROM log_lines)
LEFT JOIN workspaces USING (workspace_id)
