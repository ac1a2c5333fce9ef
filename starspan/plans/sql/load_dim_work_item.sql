WITH staged AS (
    SELECT DISTINCT
        *,
        row(start_date, target_date, completed_date, sla, lower(rtrim(priority, ' '))) AS tracked
    FROM {{stage_work_item}}
    SEMI JOIN {{item_snapshots}} USING (work_item_id, loaded_at)
), changed AS (
    FROM staged
    QUALIFY
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY work_item_id ORDER BY loaded_at)
)
SELECT
    row_number() OVER (ORDER BY loaded_at, work_item_id) AS work_item_sk,
    * EXCLUDE (loaded_at, tracked),
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY work_item_id ORDER BY loaded_at) AS valid_to,
    valid_to IS NULL AS current_flag
FROM changed
