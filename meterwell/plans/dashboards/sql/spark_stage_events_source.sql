-- with: spark_stage_feed
SELECT *, coalesce(completion_ms, first_task_launched_ms) AS event_ms FROM spark_stage_feed
