-- One row per stay of the whole history, with its neighbour's values.
WITH combined AS (
    SELECT
        work_item_id,
        date_trunc('second', start_date + INTERVAL 500 MILLISECOND) AS start_ts,
        status_id,
        min(history_id) AS history_id,
        min(loaded_at) AS first_loaded_at,
        first(location_id ORDER BY loaded_at, location_id) AS location_id,
        date_trunc('second', max(end_date) + INTERVAL 500 MILLISECOND) AS reported_end_ts
    FROM raw_state_history
    WHERE start_date IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT
        *,
        row_number() OVER in_order AS stay_no,
        lead(start_ts) OVER in_order AS next_start_ts,
        lead(status_id) OVER in_order AS next_status_id,
        lead(location_id) OVER in_order AS next_location_id
    FROM combined
    WINDOW in_order AS (
        PARTITION BY work_item_id ORDER BY start_ts, history_id NULLS LAST, status_id
    )
)
SELECT
    *,
    if(reported_end_ts < start_ts, start_ts, least(reported_end_ts, next_start_ts)) AS end_ts,
    next_start_ts IS NULL AS is_current
FROM ordered
