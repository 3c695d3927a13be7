-- with: folded_updates
SELECT workspace_id, pipeline_name, epoch_ms(completion_ms)::DATE AS completion_date,
    count(*) AS updates, count(*) FILTER (status = 'FAILED') AS failed_updates,
    avg(completion_ms - creation_ms) / 1000 AS mean_seconds
FROM folded_updates
WHERE horizon = 'all' AND creation_ms IS NOT NULL AND completion_ms IS NOT NULL
GROUP BY ALL
