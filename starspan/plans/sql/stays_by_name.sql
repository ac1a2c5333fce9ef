-- The stays of a clean load with all their dimensions.
WITH loaded AS (FROM {{ready_batches}}),
periods AS (FROM {{published_stays}}),
managed AS (
    WITH raw_employee AS (FROM raw_employee SEMI JOIN loaded USING (loaded_at)),
    raw_manager AS (FROM raw_manager SEMI JOIN loaded USING (loaded_at))
    SELECT staff.staff_id, staff.valid_from AS staff_valid_from, manager.staff_name AS manager_name
    FROM {{employee_versions}} AS staff
    LEFT JOIN {{manager_versions}} AS manager ON manager.staff_sk = staff.manager_sk
)
SELECT
    work_item_id, start_ts, status_id, end_ts, is_current, priority, item_valid_from,
    staff_id, staff_name, staff_valid_from, manager_name, location_id, office_name, status_name,
    start_date_key, start_time_key, end_date_key, end_time_key,
    if(start_date_key = -1, DATE '2050-12-31', start_ts::DATE) AS start_day,
    if(end_date_key = -1, DATE '2050-12-31', end_ts::DATE) AS end_day
FROM {{keyed_periods}}
JOIN managed USING (staff_id, staff_valid_from)
