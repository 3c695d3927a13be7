-- with: ended_queries, priced_usage
WITH hours AS (
    SELECT usage_metadata.warehouse_id AS warehouse_id,
        epoch_ms(date_trunc('hour', usage_start_time)) AS hour_ms, sum(list_cost)::DOUBLE AS cost
    FROM priced_usage WHERE covers > 0 AND usage_metadata.warehouse_id != '' GROUP BY ALL
), weights AS (
    SELECT warehouse_id, hour_ms, user_name,
        least(query_end_time_ms, hour_ms + 3600000)
            - greatest(query_start_time_ms, hour_ms) AS weight
    FROM hours JOIN ended_queries USING (warehouse_id)
    WHERE query_start_time_ms IS NOT NULL AND weight > 0
), shares AS (
    SELECT *, coalesce(weight / sum(weight) OVER (PARTITION BY warehouse_id, hour_ms), 1) AS share
    FROM hours LEFT JOIN weights USING (warehouse_id, hour_ms)
)
SELECT warehouse_id, epoch_ms(hour_ms)::DATE AS usage_date, weight IS NULL AS is_idle, user_name,
    coalesce(sum(weight), 0)::BIGINT AS query_ms, sum(cost * share) AS list_cost
FROM shares
GROUP BY ALL
