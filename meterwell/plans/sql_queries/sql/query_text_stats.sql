-- with: ended_queries
SELECT left(query_text, 4096) AS query_text, count(*) AS executions,
    count(*) FILTER (status = 'FAILED') AS failures,
    100 * avg((status != 'FINISHED')::INT) AS unfinished_percent,
    avg(duration) / 1000 AS mean_seconds,
    avg(metrics.spill_to_disk_bytes) FILTER (metrics.spill_to_disk_bytes > 0) AS mean_spill_bytes
FROM ended_queries
GROUP BY 1
