-- The rows of a table named "people", shaped for a staff dimension.
SELECT
    loaded_at,
    staff_id,
    concat(forename, ' ', surname) AS staff_name,
    (
        SELECT min(role_name) FROM raw_staff_role AS code
        WHERE code.role_id = people.role_id AND code.loaded_at = people.loaded_at
    ) AS role_name,
    image_url,
    start_date::DATE AS start_date,
    end_date::DATE AS end_date,
    manager_id,
    coalesce(people.end_date, TIMESTAMP '2050-12-31') > loaded_at AS current_flag
FROM people
WHERE regexp_matches(regexp_replace(concat(forename, surname), '\PL', '', 'g'), '\p{Latin}')
