SELECT
    work_item_id,
    assigned_to,
    min(loaded_at) AS first_loaded_at,
    row_number() OVER (ORDER BY min(loaded_at), work_item_id, assigned_to) AS assignment_sk
FROM raw_work_item
GROUP BY work_item_id, assigned_to
