WITH working_days AS (
    FROM {{expand_daily}}
    WHERE isodow(report_date) <= 5 AND strftime(report_date, '%m-%d') <> '12-25'
)
SELECT
    work_item_id,
    coalesce(sum(seconds_in_day) FILTER (status_id NOT IN (3, 4, 5, 6)), 0)::BIGINT
        AS active_seconds,
    coalesce(sum(seconds_in_day) FILTER (status_id IN (4, 6)), 0)::BIGINT AS paused_seconds,
    sla::BIGINT * 86400 AS allowed_seconds,
    active_seconds > allowed_seconds AS is_breached
FROM {{items}}
LEFT JOIN working_days USING (work_item_id)
GROUP BY work_item_id, sla
