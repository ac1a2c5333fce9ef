SELECT
    work_item_id, report_date, status_id, location_id, start_ts,
    (report_date - start_ts::DATE)::INT AS days_in_status
FROM {{stay_days}}
WHERE end_ts IS NULL OR end_ts::DATE > report_date
