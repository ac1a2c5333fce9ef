WITH counted AS (
    SELECT
        priority_id,
        start_day,
        if(completed_day < start_day, start_day, completed_day) AS completed_day
    FROM {{items}}
    WHERE start_day < '2024-06-30'
), weeks AS (
    SELECT
        priority_id,
        unnest(generate_series(
            min(start_day - dayofweek(start_day)::INT), DATE '2024-06-23', INTERVAL 7 DAY
        ))::DATE AS week_start
    FROM counted
    GROUP BY priority_id
)
SELECT
    priority_id,
    week_start,
    count(*) FILTER (start_day BETWEEN week_start AND week_start + 6) AS opened,
    count(*) FILTER (completed_day BETWEEN week_start AND week_start + 6) AS completed,
    count(*) FILTER (start_day <= week_start + 6)
        - count(*) FILTER (completed_day <= week_start + 6) AS backlog,
    avg(completed) OVER (PARTITION BY priority_id ORDER BY week_start ROWS 3 PRECEDING)
        AS completed_avg4
FROM weeks
JOIN counted USING (priority_id)
GROUP BY priority_id, week_start
