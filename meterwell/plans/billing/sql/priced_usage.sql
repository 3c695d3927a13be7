SELECT u.*, usage_metadata.job_id AS job_id, usage_metadata.job_run_id AS run_id,
    identity_metadata.run_as AS run_as, c.list_cost, coalesce(c.covers, 0) AS covers
FROM billing_usage u
LEFT JOIN (
    SELECT record_id, count(*) AS covers,
        sum(usage_quantity::DECIMAL(19, 6) * pricing."default") AS list_cost
    FROM billing_usage JOIN list_prices USING (cloud, sku_name)
    WHERE pricing."default" IS NOT NULL AND price_start_time <= usage_start_time
        AND coalesce(price_end_time >= usage_end_time, true)
    GROUP BY record_id
) c USING (record_id)
