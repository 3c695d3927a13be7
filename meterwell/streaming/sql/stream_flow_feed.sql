-- with: completed_flows
SELECT update_id, flow_name, status, queue_ms, completion_ms, queue_duration, duration,
    backlog_bytes, num_output_rows, dropped_records
FROM completed_flows
