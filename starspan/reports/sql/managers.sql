-- Each manager's latest snapshot.
FROM {{manager_snapshots}}
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY staff_id)
