-- with: cluster_log_table
SELECT cluster_id, hostname, line_no, log_time, level, message, line_count
FROM cluster_log_table
WHERE log_type = 'driver-log4j'
