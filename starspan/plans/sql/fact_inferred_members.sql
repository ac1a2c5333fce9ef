SELECT
    work_item_id,
    min(loaded_at) AS inferred_at,
    valid_from AS resolved_at,
    priority_id, sla, assigned_to,
    count(*) AS early_rows
FROM raw_state_history
LEFT JOIN {{scd_insert_new}} USING (work_item_id)
WHERE valid_from IS NULL OR loaded_at < valid_from
GROUP BY ALL
