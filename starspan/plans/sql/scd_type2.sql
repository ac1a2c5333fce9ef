WITH changed AS (
    SELECT *, row(role_id, location_id, manager_id) AS tracked
    FROM {{employee_snapshots}}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY staff_id ORDER BY loaded_at)
)
SELECT
    row_number() OVER (ORDER BY loaded_at, staff_id) AS staff_sk,
    staff_id, role_id, location_id, manager_id,
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY staff_id ORDER BY loaded_at) AS valid_to,
    valid_to IS NULL AS current_flag
FROM changed
