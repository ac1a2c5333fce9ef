WITH staff AS (
    SELECT
        person_id AS staff_id,
        first_name AS forename,
        last_name AS surname,
        concat(left(trim(first_name, ' '), 1), left(trim(last_name, ' '), 1)) AS initials,
        role_id,
        NULL::VARCHAR AS image_url,
        left(ltrim(person_id::VARCHAR, '-'), 1)::BIGINT AS location_id,
        hire_date::TIMESTAMP AS start_date,
        NULL::TIMESTAMP AS end_date
    FROM src_person
    JOIN src_employment USING (person_id)
    JOIN {{derive_lookup}} ON lower(rtrim(role_name, ' ')) = lower(rtrim(job_title, ' '))
)
SELECT 'employee' AS staff_kind, * FROM staff
QUALIFY (row_number() OVER (ORDER BY staff_id) - 1) * 100 < 49 * count(*) OVER ()
UNION ALL
SELECT 'manager', * FROM staff
QUALIFY (row_number() OVER (ORDER BY staff_id DESC) - 1) * 100 < 49 * count(*) OVER ()
