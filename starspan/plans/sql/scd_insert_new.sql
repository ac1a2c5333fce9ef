SELECT work_item_id, priority_id, sla, target_date, assigned_to, loaded_at AS valid_from
FROM {{item_snapshots}}
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY work_item_id)
