-- with: newest_runs
SELECT *, coalesce(task.setup_duration, 0) + coalesce(task.execution_duration, 0)
    + coalesce(task.cleanup_duration, 0) AS task_duration
FROM (SELECT *, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS entry FROM newest_runs)
