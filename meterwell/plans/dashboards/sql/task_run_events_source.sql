-- with: task_run_feed
SELECT *, coalesce(end_ms, start_ms) AS event_ms FROM task_run_feed
