-- with: current_jobs, usage_tags
SELECT u.record_id, account_id, u.workspace_id, w.name AS workspace_name, w.url AS workspace_url,
    sku_name, cloud, epoch_ms(usage_start_time) AS usage_start_ms,
    epoch_ms(usage_end_time) AS usage_end_ms, usage_date, usage_unit, usage_quantity, record_type,
    ingestion_date, billing_origin_product, usage_type,
    nullif(m.cluster_id, '') AS cluster_id, c.name AS cluster_name, c.source AS cluster_source,
    c.instance_pool_id AS cluster_instance_pool_id,
    nullif(m.warehouse_id, '') AS warehouse_id, h.name AS warehouse_name,
    m.instance_pool_id, m.node_type, m.job_id, m.job_run_id, m.job_name AS serverless_job_name,
    m.notebook_id, m.notebook_path, m.dlt_pipeline_id, m.dlt_update_id, m.dlt_maintenance_id,
    m.run_name, m.endpoint_name, m.endpoint_id, m.central_clean_room_id, product_features.*,
    j.name AS job_name, coalesce(t.tags, []) AS tags
FROM (SELECT *, usage_metadata AS m FROM billing_usage WHERE workspace_id IS NOT NULL) u
LEFT JOIN current_jobs j ON j.workspace_id = u.workspace_id AND j.job_id = m.job_id
LEFT JOIN resource_list w ON w.resource_id = u.workspace_id
LEFT JOIN resource_list c ON c.resource_id = nullif(m.cluster_id, '')
LEFT JOIN resource_list h ON h.resource_id = nullif(m.warehouse_id, '')
LEFT JOIN (
    SELECT record_id, list({'key': key, 'value': value} ORDER BY key) AS tags
    FROM usage_tags GROUP BY record_id
) t ON t.record_id = u.record_id
