-- with: timed_log_entries
SELECT event_id, epoch_ms(event_ms) AS log_time, workspace_id, event_type, level, message,
    origin.pipeline_id, origin.update_id, origin.flow_name, error IS NOT NULL AS is_error
FROM timed_log_entries
WHERE event_ms IS NOT NULL
