WITH loaded AS (FROM {{ready_batches}}),
raw_state_history AS (FROM raw_state_history SEMI JOIN loaded USING (loaded_at)),
raw_work_item AS (FROM raw_work_item SEMI JOIN loaded USING (loaded_at)),
raw_employee AS (FROM raw_employee SEMI JOIN loaded USING (loaded_at)),
raw_manager AS (FROM raw_manager SEMI JOIN loaded USING (loaded_at)),
raw_location AS (FROM raw_location SEMI JOIN loaded USING (loaded_at)),
raw_status AS (FROM raw_status SEMI JOIN loaded USING (loaded_at)),
-- Every row is tried in its own batch and in all later ones.
attempts AS MATERIALIZED (
    SELECT own.* EXCLUDE (loaded_at), own.loaded_at AS delivered_at, loaded.loaded_at
    FROM (SELECT *, row_number() OVER () AS row_no FROM raw_state_history) AS own
    JOIN loaded ON loaded.loaded_at >= own.loaded_at
), tried AS MATERIALIZED (
    WITH raw_state_history AS (FROM attempts) FROM {{linked_history}}
), taken AS MATERIALIZED (
    SELECT
        row_no, history_id, work_item_id, status_id, location_id, start_date, end_date, loaded_at
    FROM tried
    WHERE reason IS NULL
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY row_no)
), fact AS (
    WITH raw_state_history AS (FROM taken) FROM {{star_stays}}
)
SELECT
    own.loaded_at, own.history_id, own.work_item_id, own.status_id, own.location_id,
    own.start_date, own.end_date, own.reason,
    taken.loaded_at AS recovered_at, fact.end_ts, fact.is_current, fact.staff_id
FROM tried AS own
LEFT JOIN taken USING (row_no)
LEFT JOIN fact
    ON fact.work_item_id = taken.work_item_id
    AND fact.status_id = taken.status_id
    AND fact.start_ts = date_trunc('second', taken.start_date + INTERVAL 500 MILLISECOND)
WHERE own.loaded_at = own.delivered_at AND own.reason IS NOT NULL
