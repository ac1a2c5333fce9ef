-- The stored employee dimension.
WITH managers AS (FROM {{manager_versions}}),
staged AS (
    SELECT DISTINCT employee.*, manager.staff_sk AS manager_sk
    FROM {{stage_employee}} AS employee
    SEMI JOIN {{employee_snapshots}} USING (staff_id, loaded_at)
    ASOF LEFT JOIN managers AS manager
        ON manager.staff_id = employee.manager_id AND employee.loaded_at >= manager.valid_from
)
FROM {{staff_versions}}
