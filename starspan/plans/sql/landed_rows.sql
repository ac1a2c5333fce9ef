-- The table and batch of every raw row.
SELECT 'raw_state_history' AS table_name, loaded_at FROM raw_state_history
UNION ALL SELECT 'raw_work_item', loaded_at FROM raw_work_item
UNION ALL SELECT 'raw_employee', loaded_at FROM raw_employee
UNION ALL SELECT 'raw_manager', loaded_at FROM raw_manager
UNION ALL SELECT 'raw_staff_role', loaded_at FROM raw_staff_role
UNION ALL SELECT 'raw_location', loaded_at FROM raw_location
UNION ALL SELECT 'raw_status', loaded_at FROM raw_status
UNION ALL SELECT 'raw_priority', loaded_at FROM raw_priority
