WITH statuses AS (
    SELECT status_id, max_by(description, loaded_at) AS status_name
    FROM {{status_snapshots}}
    GROUP BY ALL
)
SELECT
    stay.work_item_id, stay.status_id, stay.location_id, start_ts,
    assigned_to, priority_id, office_name, status_name
FROM {{stays}} AS stay
ASOF LEFT JOIN {{item_snapshots}} AS item
    ON item.work_item_id = stay.work_item_id AND first_loaded_at >= item.loaded_at
ASOF LEFT JOIN {{location_snapshots}} AS office
    ON office.location_id = stay.location_id AND first_loaded_at >= office.loaded_at
LEFT JOIN statuses USING (status_id)
WHERE start_ts <= '2024-04-16 09:00:00' AND (end_ts IS NULL OR end_ts > '2024-04-16 09:00:00')
