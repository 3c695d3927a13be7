SELECT *
FROM job_versions
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, job_id ORDER BY change_time DESC, version_id DESC) = 1
