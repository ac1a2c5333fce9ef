WITH staff AS (SELECT *, NULL::BIGINT AS manager_id, TIMESTAMP '2024-07-01' AS loaded_at FROM {{derive_staff}}),
raw_employee AS (FROM staff WHERE staff_kind = 'employee'),
raw_manager AS (FROM staff WHERE staff_kind = 'manager'),
raw_staff_role AS (SELECT *, created_date AS loaded_at FROM {{derive_lookup}}),
raw_work_item AS (SELECT *, start_date AS loaded_at FROM {{derive_work_items}}),
raw_state_history AS (SELECT *, start_date AS loaded_at FROM {{derive_initial_state}}),
codes AS (
    SELECT
        unnest(range(1, 11)) AS id,
        unnest(['Not Started', 'In Progress', 'Completed', 'Paused', 'Cancelled']) AS status,
        unnest(['Low', 'Medium', 'High']) AS priority,
        unnest([
            'Zurich', 'Quebec', 'Tokyo', 'Sydney', 'London',
            'Washington', 'Malmo', 'Copenhagen', 'Oslo', 'Frankfurt'
        ]) AS office_name,
        TIMESTAMP '2024-07-01' AS loaded_at
),
raw_status AS (SELECT id AS status_id, status AS description, loaded_at FROM codes WHERE id <= 5),
raw_priority AS (SELECT id AS priority_id, priority AS description, loaded_at FROM codes WHERE id <= 3),
raw_location AS (SELECT id AS location_id, office_name, NULL::VARCHAR AS city, loaded_at FROM codes)
SELECT
    work_item_id, status_id, linked.location_id, priority,
    target_date::DATE AS target_date,
    if(reason IS NULL, linked.start_date, NULL) AS start_ts,
    if(reason IS NULL, linked.staff_name, NULL) AS staff_name,
    if(reason IS NULL, role_name, NULL) AS role_name,
    if(reason IS NULL, office_name, NULL) AS office_name,
    if(reason IS NULL, status_name, NULL) AS status_name,
    reason
FROM {{linked_history}} AS linked
JOIN raw_work_item USING (work_item_id)
LEFT JOIN {{employee_versions}} USING (staff_id)
WHERE EXISTS (FROM staff)
