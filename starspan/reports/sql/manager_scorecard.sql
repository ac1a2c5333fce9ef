WITH employees AS (
    FROM {{employee_snapshots}}
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY staff_id)
), teams AS (
    SELECT
        coalesce(manager.staff_id, -1) AS manager_id,
        if(manager.staff_id <> -1, concat(manager.forename, ' ', manager.surname), NULL)
            AS manager_name,
        count(*) AS item_count,
        count(DISTINCT assigned_to) AS staff_count,
        count(*) - count(completed_day) AS open_items,
        count(*) FILTER (coalesce(completed_day, '2024-06-30') > target_day) AS missed_items
    FROM {{items}}
    LEFT JOIN employees ON employees.staff_id = assigned_to
    LEFT JOIN {{managers}} AS manager ON manager.staff_id = employees.manager_id
    GROUP BY ALL
)
SELECT
    *,
    missed_items / item_count AS missed_share,
    rank() OVER (ORDER BY missed_items DESC) AS missed_rank
FROM teams
