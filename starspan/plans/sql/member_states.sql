-- The office versions, staff versions and stays of a clean load, each with its period and links.
WITH loaded AS (FROM {{ready_batches}}),
raw_state_history AS (FROM raw_state_history SEMI JOIN loaded USING (loaded_at)),
raw_work_item AS (FROM raw_work_item SEMI JOIN loaded USING (loaded_at)),
raw_employee AS (FROM raw_employee SEMI JOIN loaded USING (loaded_at)),
raw_manager AS (FROM raw_manager SEMI JOIN loaded USING (loaded_at)),
raw_location AS (FROM raw_location SEMI JOIN loaded USING (loaded_at)),
raw_status AS (FROM raw_status SEMI JOIN loaded USING (loaded_at))
SELECT
    'fact' AS table_name, work_item_id AS member_id, start_ts AS from_ts, status_id,
    end_ts AS to_ts, is_current,
    NULL::TIMESTAMP AS manager_valid_from, staff_valid_from, location_valid_from
FROM {{star_stays}}
UNION ALL
SELECT 'dim_location', location_id, valid_from, NULL, valid_to, current_flag, NULL, NULL, NULL
FROM {{load_dim_location}}
UNION ALL
SELECT 'dim_manager', staff_id, valid_from, NULL, valid_to, current_flag, NULL, NULL, NULL
FROM {{load_dim_manager}}
UNION ALL
SELECT
    'dim_employee', staff_id, valid_from, NULL, valid_to, current_flag, manager_valid_from, NULL, NULL
FROM {{load_dim_employee}}
