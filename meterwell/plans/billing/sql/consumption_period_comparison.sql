-- with: priced_usage
WITH scoped AS (
    SELECT scope, CASE WHEN scope = 'sku' THEN sku_name END AS sku_name, usage_quantity, list_cost,
        usage_date >= DATE '2025-03-07' AS is_current
    FROM (VALUES ('sku'), ('jobs'), ('all')) scopes(scope)
    LEFT JOIN priced_usage ON (scope != 'jobs' OR contains(sku_name, 'JOBS'))
        AND (usage_date BETWEEN DATE '2025-03-07' AND DATE '2025-04-06'
            OR usage_date BETWEEN DATE '2025-01-05' AND DATE '2025-02-04')
    WHERE scope != 'sku' OR record_id IS NOT NULL
)
SELECT scope, sku_name,
    coalesce(sum(usage_quantity) FILTER (is_current), 0) AS current_quantity,
    coalesce(sum(usage_quantity) FILTER (NOT is_current), 0) AS earlier_quantity,
    coalesce(sum(list_cost) FILTER (is_current), 0) AS current_cost,
    coalesce(sum(list_cost) FILTER (NOT is_current), 0) AS earlier_cost,
    100 * (current_cost - earlier_cost)::DOUBLE / nullif(earlier_cost, 0) AS cost_change_percent
FROM scoped
GROUP BY scope, sku_name
