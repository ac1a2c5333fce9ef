WITH ready AS (FROM {{ready_batches}}),
deadlines AS (
    WITH raw_work_item AS (FROM raw_work_item SEMI JOIN ready USING (loaded_at))
    FROM {{items}}
), days AS (
    SELECT
        *,
        unnest(range(
            start_ts::DATE,
            least(end_ts, (SELECT max(loaded_at) FROM ready))::DATE,
            INTERVAL 1 DAY
        ))::DATE AS report_date
    FROM {{published_stays}}
), judged AS (
    SELECT
        *,
        report_date > target_day AND (completed_day IS NULL OR completed_day > report_date)
            AS is_overdue
    FROM days
    JOIN deadlines USING (work_item_id)
    WHERE report_date BETWEEN '1970-01-01' AND '2050-12-30'
)
SELECT
    report_date, location_id, status_id, status_name,
    (year(report_date) + (month(report_date) >= 6)::INT)::INT AS financial_year,
    isodow(report_date) >= 6 AS is_weekend,
    count(*) AS item_count,
    count(*) FILTER (is_overdue) AS overdue_count,
    coalesce(sum(report_date - target_day) FILTER (is_overdue), 0)::BIGINT AS days_over_sla
FROM judged
GROUP BY ALL
