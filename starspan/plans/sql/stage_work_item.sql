SELECT
    loaded_at,
    work_item_id,
    start_date::DATE AS start_date,
    target_date::DATE AS target_date,
    completed_date::DATE AS completed_date,
    sla,
    (
        SELECT min(code.description) FROM raw_priority AS code
        WHERE code.priority_id = item.priority_id AND code.loaded_at = item.loaded_at
    ) AS priority
FROM raw_work_item AS item
