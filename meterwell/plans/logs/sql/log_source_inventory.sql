-- with: typed_log_lines
SELECT cluster_id, hostname, file_path, is_driver, log_type,
    if(log_type = 'spark-eventlog', string_split(file_path, '/')[-2], NULL) AS spark_context_id,
    if(log_type LIKE 'executor-%', string_split(file_path, '/')[-3], NULL) AS app_id,
    if(log_type LIKE 'executor-%', string_split(file_path, '/')[-2], NULL) AS executor_id,
    if(log_type LIKE '%-init-script-%',
        nullif(regexp_extract(file_path, '/\d+_\d+_\d+_([^/]+)\.std...\.log$', 1), ''), NULL)
        AS script_name,
    count(DISTINCT line_no) AS line_count, count(*) - line_count AS repeated_lines,
    max(line_no) - min(line_no) + 1 - line_count AS missing_lines,
    max(collected_at) AS last_collected_at
FROM typed_log_lines
GROUP BY 1, 2, 3, 4, 5
