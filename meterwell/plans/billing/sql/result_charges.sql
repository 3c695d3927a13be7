-- with: usage_slice_pairs
WITH numbered AS (
    SELECT *, count(result_state) OVER (
        PARTITION BY workspace_id, usage_date
        ORDER BY job_id, run_id, usage_end_time, record_id, period_end_time,
            result_state NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS results_before
    FROM usage_slice_pairs
), stretches AS (
    SELECT workspace_id, usage_date, results_before, sum(list_cost) AS charged
    FROM numbered GROUP BY ALL
)
SELECT workspace_id, usage_date, job_id, run_id, result_state, charged AS list_cost
FROM numbered JOIN stretches USING (workspace_id, usage_date, results_before)
WHERE result_state IS NOT NULL
