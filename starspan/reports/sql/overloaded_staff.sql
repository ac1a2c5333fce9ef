SELECT
    assigned_to,
    count(*) AS open_items,
    avg(count(*)) OVER () AS mean_open_items,
    EXISTS (
        FROM raw_employee AS employee
        WHERE staff_id = assigned_to
            AND employee.loaded_at = (SELECT max(loaded_at) FROM raw_employee)
    ) AS is_listed
FROM {{items}}
WHERE completed_date IS NULL
GROUP BY assigned_to
QUALIFY open_items > mean_open_items AND min(target_date) < '2024-06-30'
