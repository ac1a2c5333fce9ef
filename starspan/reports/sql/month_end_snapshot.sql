WITH counts AS (
    SELECT report_date AS month_end, location_id, status_id, count(*) AS stays
    FROM {{close_of_play}}
    WHERE report_date = last_day(report_date)
    GROUP BY ALL
), carried AS (
    SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM counts
)
SELECT
    month_end, location_id, status_id,
    coalesce(counts.stays, 0) AS item_count,
    coalesce(carried.stays, 0) AS previous_count,
    item_count - previous_count AS net_change
FROM counts
FULL JOIN carried USING (month_end, location_id, status_id)
WHERE month_end <= '2024-06-30'
