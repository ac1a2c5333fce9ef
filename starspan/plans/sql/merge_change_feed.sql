WITH marked AS (
    SELECT
        *,
        row(assigned_to, priority_id) AS tracked,
        lower(rtrim(description, ' ')) AS wording,
        tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens,
        wording IS DISTINCT FROM lag(wording) OVER in_order AS overwrites
    FROM {{item_snapshots}}
    WINDOW in_order AS (PARTITION BY work_item_id ORDER BY loaded_at)
), versions AS (
    SELECT
        work_item_id, assigned_to, priority_id,
        loaded_at AS valid_from,
        lead(loaded_at) OVER (PARTITION BY work_item_id ORDER BY loaded_at) AS valid_to
    FROM marked
    WHERE opens
)
SELECT
    loaded_at,
    work_item_id,
    valid_from,
    if(loaded_at = valid_from, 'INSERT', 'UPDATE') AS merge_action,
    loaded_at IS NOT DISTINCT FROM valid_to AS was_expired,
    overwrites AND loaded_at > valid_from AS was_overwritten,
    versions.assigned_to,
    versions.priority_id,
    last_value(if(overwrites OR loaded_at = valid_from, description, NULL) IGNORE NULLS) OVER (
        PARTITION BY work_item_id, valid_from ORDER BY loaded_at
    ) AS description
FROM versions
JOIN marked USING (work_item_id)
WHERE loaded_at IN (valid_from, valid_to) OR (overwrites AND loaded_at > valid_from)
