WITH periods AS (
    SELECT
        loaded_at, work_item_id, item_valid_from, staff_id, staff_valid_from,
        location_id, location_valid_from, status_id,
        date_trunc('second', start_date + INTERVAL 500 MILLISECOND) AS start_ts,
        date_trunc('second', end_date + INTERVAL 500 MILLISECOND) AS end_ts
    FROM {{linked_history}}
    WHERE reason IS NULL
)
SELECT
    *,
    1 = row_number() OVER (
        PARTITION BY loaded_at, work_item_id, location_id
        ORDER BY
            start_date_key DESC, start_time_key DESC,
            nullif(end_date_key, -1) DESC NULLS FIRST, nullif(end_time_key, -1) DESC NULLS FIRST,
            status_id DESC
    ) AS is_current
FROM (SELECT DISTINCT * EXCLUDE (start_ts, end_ts) FROM {{keyed_periods}})
