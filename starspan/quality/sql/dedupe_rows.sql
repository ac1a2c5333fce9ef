SELECT
    work_item_id, status_id, start_date, history_id, location_id, end_date, elapsed_days, loaded_at,
    count(*) OVER record AS deliveries
FROM raw_state_history
WINDOW record AS (PARTITION BY work_item_id, status_id, start_date)
QUALIFY 1 = row_number() OVER (
    record ORDER BY
        end_date DESC NULLS LAST, loaded_at DESC, history_id NULLS LAST, location_id,
        elapsed_days DESC NULLS LAST
)
