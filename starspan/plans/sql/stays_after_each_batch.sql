-- The stays as they stood after each batch, rebuilt from all rows loaded until then.
WITH combined AS (
    SELECT
        batch.loaded_at,
        work_item_id,
        date_trunc('second', start_date + INTERVAL 500 MILLISECOND) AS start_ts,
        status_id,
        min(history_id) AS history_id,
        date_trunc('second', max(end_date) + INTERVAL 500 MILLISECOND) AS reported_end_ts
    FROM (SELECT DISTINCT loaded_at FROM raw_state_history) AS batch
    JOIN raw_state_history AS history ON history.loaded_at <= batch.loaded_at
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lead(start_ts) OVER (
        PARTITION BY loaded_at, work_item_id ORDER BY start_ts, history_id NULLS LAST, status_id
    ) AS next_start_ts,
    if(reported_end_ts < start_ts, start_ts, least(reported_end_ts, next_start_ts)) AS end_ts,
    next_start_ts IS NULL AS is_current
FROM combined
