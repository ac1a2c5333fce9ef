SELECT
    loaded_at, work_item_id, start_ts, status_id,
    if(row_number() OVER by_batch = 1, 'INSERT', 'UPDATE') AS merge_action,
    lag(end_ts) OVER by_batch AS old_end_ts,
    end_ts AS new_end_ts,
    lag(is_current) OVER by_batch AS was_current,
    is_current
FROM {{stays_after_each_batch}}
WINDOW by_batch AS (PARTITION BY work_item_id, start_ts, status_id ORDER BY loaded_at)
QUALIFY old_end_ts IS DISTINCT FROM new_end_ts OR was_current IS DISTINCT FROM is_current
