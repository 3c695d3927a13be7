-- with: ended_queries
SELECT workspace_id, date_trunc('minute', epoch_ms(query_end_time_ms)) AS minute_start,
    count(*) AS queries, count(*) FILTER (status = 'FINISHED') / 60 AS finished_per_second,
    100 * avg((status = 'FAILED')::INT) AS error_percent, avg(duration) / 1000 AS mean_seconds
FROM ended_queries
GROUP BY ALL
