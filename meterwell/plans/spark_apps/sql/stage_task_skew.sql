-- with: stage_tasks
SELECT app_id, stage_id, attempt_id, count(*) AS tasks, median(task.duration) AS median_duration,
    max(task.duration) AS max_duration, max_duration / nullif(median_duration, 0) AS skew,
    first(task.task_id ORDER BY task.duration DESC, task.task_id) AS slowest_task_id,
    first(task.executor_id ORDER BY task.duration DESC, task.task_id, task.executor_id)
        AS slowest_executor_id
FROM stage_tasks
WHERE lower(task.status) = 'success' AND task.duration IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2
