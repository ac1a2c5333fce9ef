WITH names AS (
    SELECT status_id, first(description ORDER BY loaded_at DESC, description) AS status_name
    FROM raw_status
    GROUP BY ALL
)
SELECT report_date, status_id, status_name, count(*) AS item_count
FROM {{close_of_play}}
LEFT JOIN names USING (status_id)
GROUP BY ALL
