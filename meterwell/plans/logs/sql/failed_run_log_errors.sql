-- with: newest_runs, parsed_log_lines
SELECT r.workspace_id, run_id, job_id, termination_code, count(log_time) AS errors,
    min(log_time) AS first_error_time,
    first(message ORDER BY log_time, l.cluster_id, hostname, file_path, line_no)
        AS first_error_message
FROM newest_runs r
LEFT JOIN (FROM parsed_log_lines WHERE upper(level) = 'ERROR') l
    ON (l.cluster_id = r.cluster_id
        OR list_contains([task.cluster_id FOR task IN r.tasks], l.cluster_id))
    AND epoch_ms(log_time) BETWEEN start_ms // 1000 * 1000 AND end_ms
WHERE state = 'TERMINATED' AND termination_code != 'SUCCESS'
GROUP BY ALL
