-- with: judged_statement_rows
SELECT response_id, row_index, s.workspace_id, c[1] AS record_id, c[2] AS sku_name, usage_start_ms,
    usage_quantity, job_id, nullif(c[8], '') AS cluster_id, name AS cluster_name
FROM judged_statement_rows s LEFT JOIN resource_list ON resource_id = nullif(c[8], '')
WHERE fault IS NULL
