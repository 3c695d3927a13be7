-- with: usage_slice_pairs
WITH matched AS (
    SELECT * FROM usage_slice_pairs
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY period_end_time, result_state NULLS FIRST) = 1
), charged AS (
    SELECT workspace_id, job_id, run_id, list_cost,
        first_value(result_state IGNORE NULLS) OVER (
            PARTITION BY workspace_id, job_id, run_id ORDER BY usage_end_time, record_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS result_state
    FROM matched
)
SELECT workspace_id, job_id, run_id, result_state, count(*) AS records, sum(list_cost) AS list_cost
FROM charged
GROUP BY ALL
