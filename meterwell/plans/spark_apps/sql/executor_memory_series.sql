-- with: executor_sample_feed
SELECT app_id, app_name, executor_id, time_bucket(INTERVAL 5 MINUTE, polled_at) AS bucket_start,
    count(*) AS samples, avg(memory_used) AS mean_memory_used, max(memory_used) AS max_memory_used
FROM executor_sample_feed
GROUP BY ALL
