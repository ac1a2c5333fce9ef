WITH writes AS (
    SELECT
        *,
        row(
            lower(rtrim(description, ' ')), lower(rtrim(subject, ' ')),
            assigned_to, completed_date, paused_until_date
        ) AS tracked
    FROM {{item_snapshots}}
    QUALIFY
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY work_item_id ORDER BY loaded_at)
)
SELECT
    work_item_id, description, subject, assigned_to, completed_date, paused_until_date,
    min(loaded_at) OVER item AS inserted_at,
    nullif(loaded_at, inserted_at) AS updated_at,
    (count(*) OVER item - 1)::INT AS update_count
FROM writes
WINDOW item AS (PARTITION BY work_item_id)
QUALIFY loaded_at = max(loaded_at) OVER item
