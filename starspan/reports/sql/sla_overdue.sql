SELECT
    work_item_id, report_date, status_id,
    greatest(least(report_date, completed_day) - target_day, 0)::INT AS days_over_sla,
    (report_date > target_day AND (completed_day IS NULL OR completed_day > report_date)) IS TRUE
        AS is_overdue
FROM {{close_of_play}}
LEFT JOIN {{items}} USING (work_item_id)
