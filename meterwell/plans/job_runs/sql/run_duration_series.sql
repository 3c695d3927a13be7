-- with: newest_runs, run_tasks
SELECT entity, run_name, task_key, epoch_ms(end_ms)::DATE AS end_date, count(*) AS completions,
    avg(duration) / 1000 AS mean_seconds,
    avg(coalesce(queue_duration, 0)) / 1000 AS mean_queue_seconds
FROM (
    SELECT 'run' AS entity, run_name, NULL AS task_key, state, end_ms, duration, queue_duration
    FROM newest_runs
    UNION ALL
    SELECT 'task', run_name, task.task_key, task.state, task.end_ms, task_duration,
        task.queue_duration
    FROM run_tasks
)
WHERE state = 'TERMINATED' AND end_ms > 0
GROUP BY ALL
