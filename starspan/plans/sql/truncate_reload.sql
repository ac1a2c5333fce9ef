SELECT
    work_item_id::VARCHAR AS source_work_item_id,
    * EXCLUDE (work_item_id, loaded_at),
    loaded_at AS valid_from,
    NULL::TIMESTAMP AS valid_to,
    true AS current_flag
FROM {{stage_work_item}}
WHERE loaded_at = (SELECT max(loaded_at) FROM raw_work_item)
