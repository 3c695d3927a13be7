-- with: newest_stages, spark_times
SELECT entries.*, ms AS launch_ms,
    if(lower(task.status) IN ('success', 'failed', 'killed'), ms + coalesce(task.duration, 0), NULL)
        AS task_end_ms
FROM (SELECT * EXCLUDE (tasks), unnest(map_values(tasks)) AS task FROM newest_stages) entries
LEFT JOIN spark_times ON text = task.launch_time
