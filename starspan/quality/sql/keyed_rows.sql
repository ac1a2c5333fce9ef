-- Every raw row as JSON, with its table, batch and key.
SELECT
    'raw_state_history' AS table_name, loaded_at, history_id AS key_value, to_json(t) AS content
FROM raw_state_history AS t
UNION ALL SELECT 'raw_work_item', loaded_at, work_item_id, to_json(t) FROM raw_work_item AS t
UNION ALL SELECT 'raw_employee', loaded_at, staff_id, to_json(t) FROM raw_employee AS t
UNION ALL SELECT 'raw_manager', loaded_at, staff_id, to_json(t) FROM raw_manager AS t
UNION ALL SELECT 'raw_staff_role', loaded_at, role_id, to_json(t) FROM raw_staff_role AS t
UNION ALL SELECT 'raw_location', loaded_at, location_id, to_json(t) FROM raw_location AS t
UNION ALL SELECT 'raw_status', loaded_at, status_id, to_json(t) FROM raw_status AS t
UNION ALL SELECT 'raw_priority', loaded_at, priority_id, to_json(t) FROM raw_priority AS t
