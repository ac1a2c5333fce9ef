WITH stays AS (FROM {{stays}}),
edges AS (
    SELECT location_id, status_id, start_ts AS moment, 1 AS step FROM stays
    UNION ALL
    SELECT location_id, status_id, end_ts, -1 FROM stays
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY location_id, status_id ORDER BY moment) AS level
    FROM edges
    WHERE moment < '2024-07-01'
)
SELECT
    location_id, status_id,
    max(level)::BIGINT AS peak_items,
    first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
WHERE level > 0
GROUP BY ALL
