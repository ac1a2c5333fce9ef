WITH marked AS (
    SELECT
        *,
        row(status_id, start_ts) IS DISTINCT FROM lag(row(status_id, end_ts)) OVER in_order
            AS begins
    FROM {{stays}}
    WINDOW in_order AS (PARTITION BY work_item_id ORDER BY stay_no)
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY work_item_id ORDER BY stay_no))::BIGINT AS run_no
    FROM marked
)
SELECT
    work_item_id, run_no, status_id,
    min(start_ts) AS start_ts,
    last(end_ts ORDER BY stay_no) AS end_ts,
    count(*) AS stay_count
FROM numbered
GROUP BY ALL
