-- with: spark_job_events_source
FROM spark_job_events_source QUALIFY min(event) OVER (PARTITION BY app_id, spark_job_id) = 'start'
