-- What a clean load makes of each ready batch.
WITH loaded AS (FROM {{ready_batches}}),
landed AS (SELECT loaded_at, count(*) AS raw_rows FROM {{landed_rows}} GROUP BY ALL),
raw_state_history AS (FROM raw_state_history SEMI JOIN loaded USING (loaded_at)),
raw_work_item AS (FROM raw_work_item SEMI JOIN loaded USING (loaded_at)),
raw_employee AS (FROM raw_employee SEMI JOIN loaded USING (loaded_at)),
raw_manager AS (FROM raw_manager SEMI JOIN loaded USING (loaded_at)),
raw_location AS (FROM raw_location SEMI JOIN loaded USING (loaded_at)),
raw_status AS (FROM raw_status SEMI JOIN loaded USING (loaded_at)),
outcomes AS (
    SELECT loaded_at, 'rejected' AS outcome FROM {{fact_rejects}}
    UNION ALL
    SELECT valid_from, 'version' FROM {{load_dim_work_item}}
    UNION ALL
    SELECT first_loaded_at, if(end_ts IS NULL, 'open', 'closed') FROM {{star_stays}}
)
SELECT
    loaded_at,
    raw_rows,
    count(*) FILTER (outcome = 'rejected') AS rejected_rows,
    count(*) FILTER (outcome = 'version') AS item_versions,
    count(*) FILTER (outcome IN ('open', 'closed')) AS stay_count,
    count(*) FILTER (outcome = 'open') AS open_stays
FROM loaded
JOIN landed USING (loaded_at)
LEFT JOIN outcomes USING (loaded_at)
GROUP BY ALL
