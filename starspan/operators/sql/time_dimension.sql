WITH seconds AS (
    SELECT range AS elapsed, TIMESTAMP '2000-01-01' + to_seconds(range) AS t FROM range(86400)
)
SELECT
    strftime(t, '%H%M%S')::INT AS time_key,
    strftime(t, '%H:%M:%S') AS time,
    strftime(t, '%I')::INT AS hour12,
    hour(t)::INT AS hour24,
    minute(t)::INT AS minute_of_hour,
    second(t)::INT AS second_of_minute,
    (elapsed // 60)::INT AS elapsed_minutes,
    elapsed::INT AS elapsed_seconds,
    strftime(t, '%p') AS am_pm,
    strftime(t, '%H:%M:%S') AS hhmmss
FROM seconds
UNION ALL BY NAME
SELECT -1 AS time_key
