-- with: newest_stages, newest_spark_jobs, stage_job_group_links
WITH stages AS (
    SELECT *, epoch_ms(TIMESTAMP '2025-03-25') AS cursor_ms,
        NOT skipped AND first_task_launched_ms IS NOT NULL AND NOT bad_completion
            AND coalesce(completion_ms >= cursor_ms, true) AS ran,
        struct_pack(app_name, workspace_id, cluster_id, name, description,
            details := left(details, 4096), scheduling_pool, resource_profile_id, job_id,
            task_run_id, pipeline_id, flow_id, update_id) AS labels
    FROM newest_stages LEFT JOIN stage_job_group_links USING (app_id, stage_id)
)
SELECT app_id, stage_id, attempt_id, 'complete' AS event, labels.*, status, submission_ms,
    first_task_launched_ms, completion_ms, duration,
    COLUMNS('^(num|executor|result|jvm|memory|disk|peak_execution|input|output|shuffle)_'),
    peak_executor_metrics.jvm_heap_memory AS peak_executor_jvm_heap_memory,
    peak_executor_metrics.jvm_off_heap_memory AS peak_executor_jvm_off_heap_memory,
    peak_executor_metrics.on_heap_execution_memory AS peak_executor_on_heap_execution_memory,
    peak_executor_metrics.total_gc_time AS peak_executor_total_gc_time
FROM stages WHERE ran AND completion_ms > cursor_ms
UNION ALL BY NAME
SELECT app_id, stage_id, attempt_id, 'start' AS event, labels.*, submission_ms,
    first_task_launched_ms
FROM stages WHERE ran AND first_task_launched_ms > cursor_ms
UNION ALL BY NAME
SELECT app_id, stage_id, attempt_id, 'complete' AS event, labels.*, status, num_tasks
FROM stages s
WHERE skipped AND EXISTS (
    SELECT 1 FROM newest_spark_jobs j
    WHERE j.app_id = s.app_id AND list_contains(j.stage_ids, s.stage_id)
        AND j.submission_ms IS NOT NULL AND j.completion_ms > cursor_ms)
