SELECT
    work_item_id, start_ts, status_id, first_loaded_at,
    row_number() OVER (ORDER BY first_loaded_at, work_item_id, start_ts, status_id) AS rn
FROM {{stays}}
