SELECT
    row_number() OVER (ORDER BY target_day, priority_id DESC, work_item_id) AS list_position,
    work_item_id,
    (DATE '2024-06-30' - target_day)::INT AS days_over_sla,
    priority_id,
    assigned_to
FROM {{items}}
WHERE target_day < '2024-06-30' AND (completed_day IS NULL OR completed_day > '2024-06-30')
QUALIFY list_position BETWEEN 11 AND 60
