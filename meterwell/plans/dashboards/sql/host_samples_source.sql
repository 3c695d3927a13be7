-- with: response_entries, clusters
SELECT (e ->> 'sampleMs')::BIGINT AS event_ms, cluster_name, e ->> 'hostname' AS hostname,
    CASE e ->> 'isDriverNode' WHEN 'true' THEN 'driver' WHEN 'false' THEN 'worker' END AS node_role,
    (e ->> 'cpuPercent')::DOUBLE AS cpu_percent
FROM response_entries LEFT JOIN clusters USING (cluster_id)
WHERE endpoint = 'hosts' AND event_ms IS NOT NULL AND node_role IS NOT NULL
