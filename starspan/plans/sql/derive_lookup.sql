SELECT
    row_number() OVER (ORDER BY lower(rtrim(job_title, ' ')) NULLS FIRST) AS role_id,
    min(job_title) AS role_name,
    TIMESTAMP '2024-07-01' AS created_date,
    'loader' AS created_by
FROM src_employment
GROUP BY lower(rtrim(job_title, ' '))
