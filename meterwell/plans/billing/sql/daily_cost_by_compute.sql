-- with: priced_usage
SELECT usage_date, compute_kind, name AS compute_name, sum(usage_quantity) AS quantity,
    coalesce(sum(list_cost), 0) AS list_cost
FROM (
    SELECT u.*, name, if(starts_with(name, 'job'), 'job_cluster', 'cluster') AS compute_kind
    FROM priced_usage u JOIN resource_list ON resource_id = nullif(usage_metadata.cluster_id, '')
    UNION ALL
    SELECT u.*, name, 'warehouse'
    FROM priced_usage u JOIN resource_list ON resource_id = nullif(usage_metadata.warehouse_id, '')
)
WHERE name IS NOT NULL
GROUP BY ALL
