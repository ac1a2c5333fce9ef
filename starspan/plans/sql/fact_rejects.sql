SELECT loaded_at, history_id, work_item_id, status_id, location_id, start_date, end_date, reason
FROM {{linked_history}}
WHERE reason IS NOT NULL
