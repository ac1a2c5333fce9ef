SELECT
    work_item_id, start_ts, status_id, report_date,
    date_diff('second', greatest(start_ts, report_date), least(end_ts, report_date + 1))::INT
        AS seconds_in_day,
    end_ts IS NULL OR end_ts::DATE > report_date AS is_close_of_play
FROM {{stay_days}}
