-- with: priced_job_usage
SELECT * FROM priced_job_usage WHERE usage_date BETWEEN DATE '2025-03-07' AND DATE '2025-04-06'
