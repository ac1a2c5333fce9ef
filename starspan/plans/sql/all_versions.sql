-- The validity of every version in the five dimensions.
SELECT
    'work_item' AS dimension_name, work_item_id AS id, valid_from, valid_to, true AS opened_current
FROM {{load_dim_work_item}}
UNION ALL
SELECT 'manager', staff_id, valid_from, valid_to, opened_current FROM {{manager_versions}}
UNION ALL
SELECT 'employee', staff_id, valid_from, valid_to, opened_current FROM {{employee_versions}}
UNION ALL
SELECT 'location', location_id, valid_from, valid_to, true FROM {{load_dim_location}}
UNION ALL
SELECT 'status', status_id, valid_from, valid_to, true FROM {{load_dim_status}}
