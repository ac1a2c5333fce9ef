SELECT
    work_item_id, assigned_to, target_date,
    coalesce(item.completed_date, start_ts) AS completed_date,
    item.completed_date IS NULL AND start_ts IS NOT NULL AS was_updated
FROM {{items}} AS item
LEFT JOIN (FROM {{stays}} WHERE is_current AND status_id IN (3, 5)) USING (work_item_id)
