WITH steps AS (
    SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS previous_batch
    FROM (SELECT DISTINCT loaded_at FROM raw_employee)
    QUALIFY previous_batch IS NOT NULL
), later AS (
    SELECT loaded_at, staff_id, role_id, location_id, manager_id, end_date
    FROM raw_employee JOIN steps USING (loaded_at)
), earlier AS (
    SELECT steps.loaded_at, staff_id, role_id, location_id, manager_id, end_date
    FROM raw_employee JOIN steps ON raw_employee.loaded_at = previous_batch
)
SELECT loaded_at, 'added' AS diff_kind, * EXCLUDE (loaded_at) FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT loaded_at, 'removed', * EXCLUDE (loaded_at) FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT loaded_at, 'kept', * EXCLUDE (loaded_at) FROM (FROM later INTERSECT FROM earlier)
