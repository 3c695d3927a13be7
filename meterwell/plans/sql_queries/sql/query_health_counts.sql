-- with: ended_queries
SELECT workspace_id, count(*) AS queries, count(*) FILTER (status = 'FINISHED') AS finished,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'CANCELED') AS canceled,
    count(*) FILTER (metrics.spill_to_disk_bytes > 0) AS spilling,
    count(*) FILTER (metrics.network_sent_bytes > 0) AS shuffling,
    count(*) FILTER (metrics.pruned_bytes > 0 OR metrics.pruned_files_count > 0) AS pruning,
    count(*) FILTER (metrics.overloading_queue_start_timestamp > 0) AS overload_queued
FROM ended_queries
GROUP BY ALL
