SELECT
    work_item_id,
    CASE
        WHEN start_ts IS NULL THEN 'no_history'
        WHEN loaded_at IS NULL THEN 'no_item'
        WHEN status_id IN (3, 5) AND completed_date IS NULL THEN 'completion_missing'
        WHEN status_id NOT IN (3, 5) AND completed_date IS NOT NULL THEN 'not_finished'
        WHEN date_trunc('second', completed_date + INTERVAL 500 MILLISECOND) <> start_ts
            THEN 'time_differs'
    END AS finding,
    completed_date,
    status_id AS last_status_id,
    start_ts AS last_start_ts
FROM {{items}}
FULL JOIN (FROM {{stays}} WHERE is_current) USING (work_item_id)
WHERE finding IS NOT NULL
