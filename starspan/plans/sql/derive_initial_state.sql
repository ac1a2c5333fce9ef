SELECT
    row_number() OVER (ORDER BY work_item_id) AS history_id,
    work_item_id,
    left(ltrim(work_item_id::VARCHAR, '-'), 1)::BIGINT AS status_id,
    status_id AS location_id,
    TIMESTAMP '2024-07-01' AS start_date,
    NULL::TIMESTAMP AS end_date,
    0 AS elapsed_days
FROM (SELECT DISTINCT work_item_id FROM raw_work_item)
