-- with: completed_spark_work
SELECT entity,
    (row_number() OVER (PARTITION BY entity ORDER BY duration DESC, app_id, spark_job_id, stage_id,
        attempt_id, task_id NULLS FIRST, start_ms, status))::INT AS place,
    * EXCLUDE (entity)
FROM completed_spark_work
QUALIFY place <= 100
