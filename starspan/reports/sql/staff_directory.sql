WITH listed AS (
    SELECT *, true AS as_employee FROM raw_employee QUALIFY loaded_at = max(loaded_at) OVER ()
    UNION ALL
    SELECT *, false FROM raw_manager QUALIFY loaded_at = max(loaded_at) OVER ()
)
SELECT
    staff_id,
    min(concat(forename, ' ', surname)) AS staff_name,
    bool_or(as_employee) AS is_employee,
    bool_or(NOT as_employee) AS is_manager
FROM listed
WHERE staff_id IS NOT NULL
GROUP BY staff_id, lower(rtrim(concat(forename, ' ', surname), ' '))
