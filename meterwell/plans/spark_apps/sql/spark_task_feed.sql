-- with: stage_tasks, stage_job_group_links
WITH kept AS (
    SELECT *, epoch_ms(TIMESTAMP '2025-03-25') AS cursor_ms, task.task_metrics AS m,
        struct_pack(app_id, app_name, stage_id, stage_attempt_id := attempt_id, stage_name := name,
            stage_description := description, stage_status := status,
            task_id := task.task_id) AS ids,
        struct_pack(task_index := task.task_index, attempt := task.attempt,
            partition_id := task.partition_id, executor_id := task.executor_id,
            task_locality := task.task_locality, speculative := task.speculative,
            job_id, task_run_id, pipeline_id, flow_id, update_id) AS labels
    FROM stage_tasks LEFT JOIN stage_job_group_links USING (app_id, stage_id)
    WHERE NOT skipped AND first_task_launched_ms IS NOT NULL AND NOT bad_completion
        AND coalesce(completion_ms >= cursor_ms, true)
)
SELECT ids.*, 'complete' AS event, labels.*, lower(task.status) AS status, launch_ms,
    task_end_ms AS completion_ms, task.duration, task.scheduler_delay, task.getting_result_time,
    m.* EXCLUDE (input_metrics, output_metrics, shuffle_read_metrics, shuffle_write_metrics),
    m.input_metrics.bytes_read AS input_bytes_read,
    m.input_metrics.records_read AS input_records_read,
    m.output_metrics.bytes_written AS output_bytes_written,
    m.output_metrics.records_written AS output_records_written,
    m.shuffle_read_metrics.fetch_wait_time AS shuffle_read_fetch_wait_time,
    m.shuffle_read_metrics.remote_bytes_read AS shuffle_read_remote_bytes_read,
    m.shuffle_read_metrics.local_bytes_read AS shuffle_read_local_bytes_read,
    m.shuffle_read_metrics.records_read AS shuffle_read_records_read,
    m.shuffle_write_metrics.bytes_written AS shuffle_write_bytes_written,
    m.shuffle_write_metrics.write_time AS shuffle_write_write_time,
    m.shuffle_write_metrics.records_written AS shuffle_write_records_written
FROM kept WHERE task_end_ms > cursor_ms
UNION ALL BY NAME
SELECT ids.*, 'start' AS event, labels.*, launch_ms FROM kept WHERE launch_ms > cursor_ms
