WITH periods AS (
    SELECT
        loaded_at, work_item_id, location_id, status_id,
        date_trunc('second', start_date + INTERVAL 500 MILLISECOND) AS start_ts,
        date_trunc('second', end_date + INTERVAL 500 MILLISECOND) AS end_ts
    FROM {{linked_history}}
    WHERE reason IS NULL
), as_text AS (
    SELECT DISTINCT
        * EXCLUDE (start_ts, end_ts),
        concat(start_date_key, start_time_key) AS start_text,
        replace(concat(end_date_key, end_time_key), '-1', '99999999') AS end_text
    FROM {{keyed_periods}}
)
SELECT
    * EXCLUDE (start_text, end_text),
    1 = row_number() OVER (
        entity ORDER BY
            start_date_key DESC, start_time_key DESC,
            nullif(end_date_key, -1) DESC NULLS FIRST, nullif(end_time_key, -1) DESC NULLS FIRST,
            status_id DESC
    ) AS is_current
FROM as_text
WINDOW entity AS (PARTITION BY loaded_at, work_item_id, location_id)
QUALIFY is_current <> (
    start_text = max(start_text) OVER entity AND end_text = max(end_text) OVER entity
)
