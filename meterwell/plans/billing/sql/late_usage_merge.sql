SELECT workspace_id, usage_date, sku_name, usage_unit, count(*) AS records,
    sum(usage_quantity) AS quantity,
    count(*) FILTER (record_type IN ('RETRACTION', 'RESTATEMENT')) AS corrections,
    coalesce(sum(usage_quantity) FILTER (ingestion_date - usage_date > 1), 0) AS late_quantity,
    max(ingestion_date) AS last_ingestion_date
FROM billing_usage
GROUP BY ALL
