-- with: parsed_log_lines
WITH numbered AS (
    SELECT *, coalesce(max(line_no) FILTER (log_type = 'driver-log4j' AND level IS NOT NULL) OVER (
        PARTITION BY cluster_id, hostname, file_path ORDER BY line_no), line_no) AS record_no
    FROM parsed_log_lines
)
SELECT cluster_id, hostname, file_path, record_no AS line_no,
    first(l.workspace_id ORDER BY l.line_no) AS workspace_id, name AS cluster_name, log_type,
    first(log_time ORDER BY l.line_no) AS log_time, first(level ORDER BY l.line_no) AS level,
    string_agg(message, chr(10) ORDER BY l.line_no) AS message, count(*) AS line_count
FROM numbered l LEFT JOIN resource_list ON resource_id = cluster_id
GROUP BY ALL
