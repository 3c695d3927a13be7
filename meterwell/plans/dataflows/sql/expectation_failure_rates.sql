-- with: completed_flows
SELECT workspace_id, pipeline_name, flow_name, entry.name, entry.dataset, count(*) AS checks,
    count(*) FILTER (entry.failed_records > 0) AS failing_checks,
    coalesce(sum(entry.passed_records), 0) AS passed_records,
    coalesce(sum(entry.failed_records), 0) AS failed_records,
    100 * failed_records / nullif(passed_records + failed_records, 0) AS failed_percent
FROM (SELECT *, unnest(data_quality.expectations) AS entry FROM completed_flows)
GROUP BY 1, 2, 3, 4, 5
HAVING failing_checks > 0
