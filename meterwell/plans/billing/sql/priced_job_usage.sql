-- with: priced_usage
SELECT *
FROM priced_usage
WHERE contains(sku_name, 'JOBS') AND workspace_id IS NOT NULL AND job_id IS NOT NULL AND covers > 0
