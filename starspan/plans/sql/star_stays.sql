-- The stays that a load of all batches publishes, with the labels of their first accepted row.
WITH accepted AS (FROM {{linked_history}} WHERE reason IS NULL),
labels AS (
    SELECT DISTINCT
        work_item_id, status_id, location_id,
        loaded_at AS first_loaded_at,
        priority, item_valid_from, staff_id, staff_name, staff_valid_from, office_name, status_name,
        location_valid_from
    FROM accepted
)
SELECT
    work_item_id, start_ts, status_id, end_ts, is_current, priority, item_valid_from,
    staff_id, staff_name, staff_valid_from, location_id, office_name, status_name, first_loaded_at,
    location_valid_from
FROM (WITH raw_state_history AS (FROM accepted) FROM {{stays}})
JOIN labels USING (work_item_id, status_id, location_id, first_loaded_at)
