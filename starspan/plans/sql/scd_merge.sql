WITH marked AS (
    SELECT
        *,
        row(assigned_to, priority_id) AS tracked,
        row(lower(rtrim(description, ' ')), lower(rtrim(subject, ' '))) AS wording,
        tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens,
        wording IS DISTINCT FROM lag(wording) OVER in_order AS overwrites
    FROM {{item_snapshots}}
    WINDOW in_order AS (PARTITION BY work_item_id ORDER BY loaded_at)
), reworded AS (
    SELECT version.* REPLACE (later.description AS description, later.subject AS subject)
    FROM marked AS version
    JOIN marked AS later USING (work_item_id)
    WHERE version.opens AND (later.overwrites OR later.loaded_at = version.loaded_at)
    QUALIFY
        later.loaded_at = max(later.loaded_at) OVER (PARTITION BY work_item_id, version.loaded_at)
)
SELECT
    row_number() OVER (ORDER BY loaded_at, work_item_id) AS work_item_sk,
    work_item_id, description, subject, assigned_to, priority_id, sla,
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY work_item_id ORDER BY loaded_at) AS valid_to,
    valid_to IS NULL AS current_flag
FROM reworded
