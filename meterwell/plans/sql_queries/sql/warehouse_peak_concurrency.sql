-- with: ended_queries
WITH spans AS (
    SELECT warehouse_id, query_start_time_ms AS began, query_end_time_ms AS ended,
        metrics.overloading_queue_start_timestamp > 0 AS overloaded
    FROM ended_queries WHERE warehouse_id IS NOT NULL AND began < ended
), starts AS (
    SELECT *, (
        SELECT count(*) FROM spans other
        WHERE other.warehouse_id = own.warehouse_id AND other.began <= own.began
            AND other.ended > own.began) AS active
    FROM spans own
)
SELECT warehouse_id, epoch_ms(began)::DATE AS start_date, count(*) AS queries,
    count(*) FILTER (overloaded) AS overload_queued, max(active) AS peak_concurrency,
    first(began ORDER BY active DESC, began) AS peak_ms
FROM starts
GROUP BY ALL
