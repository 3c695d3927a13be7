-- with: unreported_flows
SELECT update_id, flow_name, (position - 1)::INT AS entry_index, workspace_id, pipeline_id,
    pipeline_name, flow_id, entry.name, entry.dataset,
    coalesce(entry.passed_records, 0) AS passed_records,
    coalesce(entry.failed_records, 0) AS failed_records
FROM (
    SELECT *, unnest(data_quality.expectations) AS entry,
        generate_subscripts(data_quality.expectations, 1) AS position
    FROM unreported_flows WHERE queue_ms IS NOT NULL AND completion_ms > cursor_ms
)
