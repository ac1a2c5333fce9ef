WITH records AS (
    SELECT work_item_id, status_id, start_date, min(loaded_at) AS loaded_at
    FROM raw_state_history
    WHERE start_date IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        start_date < max(start_date) OVER (
            PARTITION BY work_item_id ORDER BY loaded_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS is_out_of_order
    FROM records
), totals AS (
    SELECT
        loaded_at,
        count(*) AS row_count,
        count(end_date) AS closed_rows,
        count(DISTINCT work_item_id) AS distinct_items,
        count(DISTINCT history) AS distinct_rows,
        min(start_date) AS min_start,
        max(start_date) AS max_start,
        lag(loaded_at) OVER (ORDER BY loaded_at) AS previous_batch
    FROM raw_state_history AS history
    GROUP BY loaded_at
)
SELECT
    totals.* EXCLUDE (previous_batch),
    count(start_date) AS new_records,
    count(*) FILTER (start_date <= previous_batch) AS late_records,
    count(*) FILTER (is_out_of_order) AS out_of_order_records
FROM totals
LEFT JOIN judged USING (loaded_at)
GROUP BY ALL
