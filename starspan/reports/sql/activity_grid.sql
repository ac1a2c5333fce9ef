WITH offices AS (
    SELECT location_id FROM raw_location WHERE location_id IS NOT NULL
    UNION
    SELECT -1
), grid AS (
    SELECT location_id, (cell // 24 + 1)::INT AS weekday_no, (cell % 24)::INT AS hour24
    FROM (SELECT location_id, unnest(range(168)) AS cell FROM offices)
), starts AS (
    SELECT
        work_item_id,
        if(location_id IN (FROM offices), location_id, -1) AS location_id,
        (dayofweek(start_ts) + 1)::INT AS weekday_no,
        hour(start_ts)::INT AS hour24
    FROM {{stays}}
)
SELECT
    location_id, weekday_no, hour24,
    count(work_item_id) AS stay_count,
    count(DISTINCT work_item_id) AS item_count
FROM grid
LEFT JOIN starts USING (location_id, weekday_no, hour24)
GROUP BY ALL
