-- with: completed_flows
SELECT workspace_id, pipeline_name, flow_name, count(*) AS executions,
    avg(queue_duration) / 1000 AS mean_queue_seconds, avg(num_output_rows) AS mean_output_rows,
    avg(backlog_bytes) AS mean_backlog_bytes
FROM completed_flows
GROUP BY ALL
