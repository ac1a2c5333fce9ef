WITH holdings AS (
    SELECT
        work_item_id,
        assigned_to,
        date_trunc('second', loaded_at + INTERVAL 500 MILLISECOND) AS taken,
        if(row_number() OVER in_order = 1, '-infinity', taken) AS held_from,
        lead(taken, 1, 'infinity') OVER in_order AS held_until
    FROM {{item_snapshots}}
    WINDOW in_order AS (PARTITION BY work_item_id ORDER BY loaded_at)
), shares AS (
    SELECT
        work_item_id,
        coalesce(assigned_to, -1) AS assigned_to,
        status_id,
        date_diff(
            'second', greatest(start_ts, held_from), least(end_ts, held_until, '2024-07-01')
        ) AS seconds
    FROM {{stays}}
    LEFT JOIN holdings USING (work_item_id)
)
SELECT
    assigned_to,
    status_id,
    sum(seconds)::BIGINT AS held_seconds,
    count(DISTINCT work_item_id) AS item_count
FROM shares
WHERE seconds > 0
GROUP BY ALL
