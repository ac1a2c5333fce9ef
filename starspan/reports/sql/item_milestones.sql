SELECT
    work_item_id,
    min(start_ts) AS opened_ts,
    min(start_ts) FILTER (status_id = 2) AS first_worked_ts,
    min(start_ts) FILTER (status_id IN (4, 6)) AS first_paused_ts,
    if(max_by(status_id, stay_no) IN (3, 5), max(start_ts), NULL) AS finished_ts,
    max_by(status_id, stay_no) AS last_status_id,
    count(*) AS stay_count,
    count(*) FILTER (status_id IN (3, 5) AND next_status_id NOT IN (3, 5)) AS reopen_count,
    date_diff('second', opened_ts, first_worked_ts) AS seconds_to_work,
    date_diff('second', opened_ts, finished_ts) AS seconds_to_finish
FROM {{stays}}
GROUP BY work_item_id
