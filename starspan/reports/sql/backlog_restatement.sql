WITH known AS (FROM {{stays_after_each_batch}}),
views AS (
    SELECT loaded_at, status_id, start_ts, end_ts, true AS as_reported FROM known
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT loaded_at) FROM raw_state_history)),
        status_id, start_ts, end_ts, false
    FROM {{stays}}
)
SELECT
    loaded_at,
    status_id,
    loaded_at::DATE - 1 AS report_date,
    count(*) FILTER (as_reported) AS reported_count,
    count(*) FILTER (NOT as_reported) AS final_count,
    final_count - reported_count AS correction
FROM views
WHERE start_ts::DATE <= report_date AND (end_ts IS NULL OR end_ts::DATE > report_date)
GROUP BY loaded_at, status_id
