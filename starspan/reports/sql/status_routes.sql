WITH entries AS (
    SELECT work_item_id, status_id, min(stay_no) AS entered, count(*) AS stays
    FROM {{stays}}
    GROUP BY ALL
), routes AS (
    SELECT
        string_agg(status_id::VARCHAR, '>' ORDER BY entered) AS route,
        sum(stays) AS stays,
        count(*) AS statuses
    FROM entries
    GROUP BY work_item_id
)
SELECT
    route,
    count(*) AS item_count,
    sum(stays)::BIGINT AS stay_count,
    count(*) FILTER (stays > statuses) AS looping_items,
    rank() OVER (ORDER BY count(*) DESC) AS route_rank
FROM routes
GROUP BY route
