-- with: newest_spark_jobs
SELECT app_id, stage_id, spark_job_id, job_id, task_run_id, pipeline_id, flow_id, update_id
FROM (SELECT *, unnest(stage_ids) AS stage_id FROM newest_spark_jobs)
WHERE stage_id IS NOT NULL AND (job_id IS NOT NULL OR pipeline_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY spark_job_id) = 1
