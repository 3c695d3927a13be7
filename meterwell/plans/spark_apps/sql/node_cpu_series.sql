-- with: response_entries
SELECT cluster_id, name AS cluster_name, e ->> 'hostname' AS hostname,
    if((e ->> 'isDriverNode') = 'true', 'driver', 'worker') AS node_role,
    time_bucket(INTERVAL 5 MINUTE, epoch_ms((e ->> 'sampleMs')::BIGINT)) AS bucket_start,
    count(*) AS samples, avg((e ->> 'cpuPercent')::DOUBLE) AS mean_cpu_percent
FROM response_entries LEFT JOIN resource_list ON resource_id = cluster_id
WHERE endpoint = 'hosts' AND (e ->> 'sampleMs') IS NOT NULL
    AND (e ->> 'isDriverNode') IN ('true', 'false')
GROUP BY ALL
