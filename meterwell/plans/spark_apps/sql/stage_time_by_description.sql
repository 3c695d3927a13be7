-- with: newest_stages, stage_tasks
SELECT app_name, description, count(stage_ms) AS stages, avg(stage_ms) / 1000 AS mean_stage_seconds,
    avg(run_ms) / 1000 AS mean_executor_run_seconds, avg(gc_ms) / 1000 AS mean_gc_seconds,
    count(task_ms) AS tasks, avg(task_ms) / 1000 AS mean_task_seconds
FROM (
    SELECT app_name, description, duration AS stage_ms, coalesce(executor_run_time, 0) AS run_ms,
        coalesce(jvm_gc_time, 0) AS gc_ms
    FROM newest_stages WHERE duration IS NOT NULL AND NOT skipped
    UNION ALL BY NAME
    SELECT app_name, description, coalesce(task.duration, 0) AS task_ms
    FROM stage_tasks WHERE duration IS NOT NULL AND NOT skipped AND task_end_ms IS NOT NULL
)
GROUP BY ALL
