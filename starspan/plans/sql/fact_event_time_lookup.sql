SELECT
    work_item_id, start_ts, status_id,
    CASE
        WHEN loaded_at <= start_ts THEN 'in_force'
        WHEN loaded_at > start_ts THEN 'backfilled'
        ELSE 'unknown'
    END AS match_kind,
    loaded_at AS snapshot_at,
    assigned_to,
    priority_id
FROM {{stays}}
LEFT JOIN {{item_snapshots}} USING (work_item_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY work_item_id, start_ts, status_id
    ORDER BY if(loaded_at <= start_ts, loaded_at, NULL) DESC NULLS LAST, loaded_at
)
