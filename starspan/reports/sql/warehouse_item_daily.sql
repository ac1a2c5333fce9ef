WITH ready AS (FROM {{ready_batches}}),
deadlines AS (
    WITH raw_work_item AS (FROM raw_work_item SEMI JOIN ready USING (loaded_at))
    SELECT work_item_id, target_day, completed_day FROM {{items}}
), days AS (
    SELECT
        *,
        unnest(range(
            start_ts::DATE,
            least(end_ts, (SELECT max(loaded_at) FROM ready))::DATE,
            INTERVAL 1 DAY
        ))::DATE AS report_date
    FROM {{published_stays}}
)
SELECT
    work_item_id, report_date, start_ts, status_id, status_name, priority, staff_id, staff_name,
    location_id, office_name,
    target_day AS target_date,
    completed_day AS completed_date,
    (report_date > target_day AND (completed_day IS NULL OR completed_day > report_date)) IS TRUE
        AS is_overdue,
    greatest(least(report_date, completed_day) - target_day, 0)::INT AS days_over_sla
FROM days
JOIN deadlines USING (work_item_id)
WHERE report_date BETWEEN '1970-01-01' AND '2050-12-30'
