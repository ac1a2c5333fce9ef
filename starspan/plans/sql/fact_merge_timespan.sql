WITH periods AS (
    SELECT work_item_id, start_ts, status_id, location_id, reported_end_ts, end_ts, is_current
    FROM {{stays}}
)
FROM {{keyed_periods}}
