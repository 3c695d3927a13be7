-- with: newest_stages, spark_job_snapshots
SELECT app_id, stage_id, attempt_id, s.status, spark_job_id, job_id, task_run_id, pipeline_id,
    flow_id, update_id
FROM newest_stages s
LEFT JOIN (
    SELECT *, unnest(stage_ids) AS stage_id FROM spark_job_snapshots
    WHERE job_id IS NOT NULL OR pipeline_id IS NOT NULL
) j USING (app_id, stage_id)
QUALIFY row_number() OVER (
    PARTITION BY app_id, stage_id, attempt_id ORDER BY spark_job_id, j.polled_at DESC) = 1
