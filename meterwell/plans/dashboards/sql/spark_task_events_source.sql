-- with: spark_task_feed
SELECT *, coalesce(completion_ms, launch_ms) AS event_ms FROM spark_task_feed
