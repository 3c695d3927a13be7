-- with: spark_job_snapshots
SELECT * FROM spark_job_snapshots
QUALIFY row_number() OVER (PARTITION BY app_id, spark_job_id ORDER BY polled_at DESC) = 1
