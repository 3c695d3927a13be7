-- with: current_jobs
SELECT record_id, entry.key AS key, entry.value AS value
FROM (
    SELECT record_id, unnest(map_entries(custom_tags)) AS entry, 2 AS priority FROM billing_usage
    UNION ALL
    SELECT record_id, unnest(map_entries(j.tags)), 1
    FROM billing_usage u
    JOIN current_jobs j ON j.workspace_id = u.workspace_id AND j.job_id = u.usage_metadata.job_id
)
QUALIFY row_number() OVER (PARTITION BY record_id, entry.key ORDER BY priority) = 1
