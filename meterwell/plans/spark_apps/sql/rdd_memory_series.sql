-- with: rdd_sample_feed
SELECT "sample", app_id, rdd_id, rdd_name, block_name,
    time_bucket(INTERVAL 5 MINUTE, polled_at) AS bucket_start, count(*) AS samples,
    avg(memory_used) AS mean_memory_used
FROM rdd_sample_feed
WHERE "sample" != 'distribution'
GROUP BY ALL
