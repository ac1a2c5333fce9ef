WITH children AS (
    UNPIVOT (
        SELECT 'raw_state_history' AS child_table, loaded_at, work_item_id, status_id, location_id
        FROM raw_state_history
        UNION ALL BY NAME
        SELECT 'raw_work_item' AS child_table, loaded_at, priority_id, assigned_to
        FROM raw_work_item
        UNION ALL BY NAME
        SELECT 'raw_employee' AS child_table, loaded_at, role_id, location_id, manager_id
        FROM raw_employee
        UNION ALL BY NAME
        SELECT 'raw_manager' AS child_table, loaded_at, role_id, location_id, manager_id
        FROM raw_manager
    )
    ON COLUMNS(* EXCLUDE (child_table, loaded_at)) INTO NAME child_column VALUE missing_value
), parents (child_column, missing_value, parent_loaded_at) AS (
    SELECT 'work_item_id', work_item_id, min(loaded_at) FROM raw_work_item GROUP BY ALL
    UNION ALL SELECT 'status_id', status_id, min(loaded_at) FROM raw_status GROUP BY ALL
    UNION ALL SELECT 'location_id', location_id, min(loaded_at) FROM raw_location GROUP BY ALL
    UNION ALL SELECT 'priority_id', priority_id, min(loaded_at) FROM raw_priority GROUP BY ALL
    UNION ALL SELECT 'assigned_to', staff_id, min(loaded_at) FROM raw_employee GROUP BY ALL
    UNION ALL SELECT 'role_id', role_id, min(loaded_at) FROM raw_staff_role GROUP BY ALL
    UNION ALL SELECT 'manager_id', staff_id, min(loaded_at) FROM raw_manager GROUP BY ALL
)
SELECT
    child_table, child_column, missing_value,
    count(*) AS orphan_rows,
    min(loaded_at) AS first_loaded_at,
    parent_loaded_at
FROM children
LEFT JOIN parents USING (child_column, missing_value)
WHERE parent_loaded_at IS NULL OR parent_loaded_at > loaded_at
GROUP BY ALL
