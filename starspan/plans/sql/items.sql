-- Each item's latest snapshot, with its times also cut to dates.
SELECT
    *,
    start_date::DATE AS start_day,
    target_date::DATE AS target_day,
    completed_date::DATE AS completed_day
FROM {{item_snapshots}}
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY work_item_id)
