-- with: spark_job_snapshots
SELECT app_id, spark_job_id, submission_ms, last(app_name ORDER BY polled_at) AS app_name,
    last(cluster_id ORDER BY polled_at) AS cluster_id,
    last(description ORDER BY polled_at) AS description, max(polled_at) AS last_polled_at
FROM spark_job_snapshots
WHERE submission_ms IS NOT NULL AND NOT bad_completion
GROUP BY ALL
HAVING count(completion_ms) = 0
