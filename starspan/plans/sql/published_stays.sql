-- The star's stays when only the ready batches are loaded.
WITH loaded AS (FROM {{ready_batches}}),
raw_state_history AS (FROM raw_state_history SEMI JOIN loaded USING (loaded_at)),
raw_work_item AS (FROM raw_work_item SEMI JOIN loaded USING (loaded_at)),
raw_employee AS (FROM raw_employee SEMI JOIN loaded USING (loaded_at)),
raw_manager AS (FROM raw_manager SEMI JOIN loaded USING (loaded_at)),
raw_location AS (FROM raw_location SEMI JOIN loaded USING (loaded_at)),
raw_status AS (FROM raw_status SEMI JOIN loaded USING (loaded_at))
FROM {{star_stays}}
