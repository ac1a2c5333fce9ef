-- The size of each warehouse table after loading the batches in a table named "loaded".
WITH raw_state_history AS (FROM raw_state_history SEMI JOIN loaded USING (loaded_at)),
raw_work_item AS (FROM raw_work_item SEMI JOIN loaded USING (loaded_at)),
raw_employee AS (FROM raw_employee SEMI JOIN loaded USING (loaded_at)),
raw_manager AS (FROM raw_manager SEMI JOIN loaded USING (loaded_at)),
raw_location AS (FROM raw_location SEMI JOIN loaded USING (loaded_at)),
raw_status AS (FROM raw_status SEMI JOIN loaded USING (loaded_at)),
stored AS (
    SELECT 'dim_' || dimension_name AS table_name, valid_to IS NULL AS is_open FROM {{all_versions}}
    UNION ALL
    SELECT 'fact', end_ts IS NULL FROM {{star_stays}}
)
SELECT
    table_name,
    count(is_open) AS row_count,
    count(*) FILTER (is_open) AS open_rows,
    (SELECT max(loaded_at) FROM loaded) AS last_loaded_at
FROM unnest(['dim_work_item', 'dim_manager', 'dim_employee', 'dim_location', 'dim_status', 'fact'])
    AS names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
