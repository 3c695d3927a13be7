-- with: priced_usage, usage_tags
SELECT date_trunc('month', usage_date)::DATE AS usage_month, key AS tag_key, value AS tag_value,
    count(*) AS records, coalesce(sum(list_cost), 0) AS list_cost
FROM priced_usage LEFT JOIN usage_tags USING (record_id)
GROUP BY ALL
