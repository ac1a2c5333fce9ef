SELECT
    work_item_id, start_ts, status_id,
    CASE
        WHEN reported_end_ts < start_ts THEN 'reversed'
        WHEN reported_end_ts IS NULL AND next_start_ts IS NOT NULL THEN 'unclosed'
        WHEN reported_end_ts > next_start_ts THEN 'overlap'
        WHEN reported_end_ts < next_start_ts THEN 'gap'
    END AS finding,
    reported_end_ts,
    next_start_ts,
    abs(date_diff('second', reported_end_ts, if(finding = 'reversed', start_ts, next_start_ts)))
        AS off_by_seconds
FROM {{stays}}
WHERE finding IS NOT NULL
