SELECT
    status_id AS from_status_id,
    next_status_id AS to_status_id,
    count(*) AS move_count,
    count(DISTINCT work_item_id) AS item_count,
    count(*) FILTER (location_id <> next_location_id) AS relocations,
    count(*) / sum(count(*)) OVER (PARTITION BY status_id) AS share,
    avg(date_diff('second', start_ts, next_start_ts)) AS mean_seconds
FROM {{stays}}
WHERE NOT is_current
GROUP BY status_id, next_status_id
