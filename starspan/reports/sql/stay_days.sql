-- Every stay with each day that it touches, up to the report day.
SELECT
    *,
    unnest(generate_series(
        start_ts::DATE, least(end_ts::DATE, DATE '2024-06-30'), INTERVAL 1 DAY
    ))::DATE AS report_date
FROM {{stays}}
