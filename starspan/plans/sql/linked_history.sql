-- Every history row with the versions that it points to, or with the reason why it cannot load.
WITH holders AS (
    SELECT work_item_id, loaded_at, min(assigned_to) AS staff_id, count(*) AS variants
    FROM (SELECT DISTINCT * FROM raw_work_item)
    GROUP BY ALL
)
SELECT
    history.*,
    holders.staff_id,
    item.valid_from AS item_valid_from,
    item.priority,
    staff.valid_from AS staff_valid_from,
    staff.staff_name,
    office.valid_from AS location_valid_from,
    office.office_name,
    status.status_name,
    CASE
        WHEN history.start_date IS NULL THEN 'no_start'
        WHEN variants IS NULL THEN 'item_missing'
        WHEN variants > 1 THEN 'item_conflict'
        WHEN staff.opened_current IS NOT TRUE THEN 'staff_not_current'
        WHEN office.valid_from IS NULL THEN 'location_unknown'
        WHEN status.valid_from IS NULL THEN 'status_unknown'
    END AS reason
FROM raw_state_history AS history
LEFT JOIN holders USING (work_item_id, loaded_at)
ASOF LEFT JOIN {{load_dim_work_item}} AS item
    ON item.work_item_id = history.work_item_id AND history.loaded_at >= item.valid_from
ASOF LEFT JOIN {{employee_versions}} AS staff
    ON staff.staff_id = holders.staff_id AND history.loaded_at >= staff.valid_from
ASOF LEFT JOIN {{load_dim_location}} AS office
    ON office.location_id = history.location_id AND history.loaded_at >= office.valid_from
ASOF LEFT JOIN {{load_dim_status}} AS status
    ON status.status_id = history.status_id AND history.loaded_at >= status.valid_from
