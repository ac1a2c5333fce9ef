WITH judged AS (
    SELECT
        *,
        (loaded_at::DATE - target_date::DATE)::INT AS days_over_sla,
        (completed_date IS NULL AND days_over_sla > 0) IS TRUE AS is_overdue
    FROM {{item_snapshots}}
)
SELECT
    work_item_id,
    loaded_at AS raised_at,
    assigned_to,
    days_over_sla,
    (
        SELECT min(later.loaded_at) FROM judged AS later
        WHERE later.work_item_id = judged.work_item_id
            AND later.loaded_at > judged.loaded_at AND NOT later.is_overdue
    ) AS cleared_at
FROM judged
WHERE is_overdue
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY work_item_id)
