SELECT
    employee.* EXCLUDE (manager_sk, valid_from, valid_to, opened_current, current_flag),
    manager.staff_id AS manager_id,
    manager.valid_from AS manager_valid_from,
    employee.valid_from,
    employee.valid_to,
    employee.current_flag
FROM {{employee_versions}} AS employee
LEFT JOIN {{manager_versions}} AS manager ON manager.staff_sk = employee.manager_sk
