-- with: priced_usage, response_entries
SELECT cluster_id, name AS cluster_name, hour::DATE AS usage_date, count(*) AS billed_hours,
    count(cpu) AS sampled_hours, coalesce(sum(cost), 0) AS list_cost,
    coalesce(sum(cost) FILTER (cpu IS NULL), 0) AS unsampled_cost, avg(cpu) AS mean_cpu_percent,
    sum(coalesce(cost, 0) * (1 - cpu / 100)) AS unused_cost
FROM (
    SELECT usage_metadata.cluster_id, date_trunc('hour', usage_start_time) AS hour,
        sum(list_cost) AS cost
    FROM priced_usage WHERE usage_metadata.cluster_id != '' GROUP BY ALL
)
LEFT JOIN (
    SELECT cluster_id, date_trunc('hour', epoch_ms((e ->> 'sampleMs')::BIGINT)) AS hour,
        avg((e ->> 'cpuPercent')::DOUBLE) AS cpu
    FROM response_entries WHERE endpoint = 'hosts' AND (e ->> 'isDriverNode') = 'false' GROUP BY ALL
) USING (cluster_id, hour)
LEFT JOIN resource_list ON resource_id = cluster_id
GROUP BY ALL
