-- with: folded_updates, priced_usage
SELECT update_id, u.workspace_id, pipeline_id, pipeline_name, status,
    completion_ms - creation_ms AS duration, count(record_id) AS records,
    coalesce(sum(usage_quantity), 0) AS quantity, coalesce(sum(list_cost), 0) AS list_cost
FROM folded_updates u LEFT JOIN priced_usage ON usage_metadata.dlt_update_id = update_id
WHERE horizon = 'all'
GROUP BY ALL
