WITH changed AS (
    SELECT *, lower(rtrim(description, ' ')) AS tracked
    FROM {{status_snapshots}}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY status_id ORDER BY loaded_at)
)
SELECT
    row_number() OVER (ORDER BY min(loaded_at), status_id) AS status_sk,
    status_id,
    max_by(description, loaded_at) AS status_name,
    status_name AS status_description,
    min(loaded_at) AS valid_from,
    NULL::TIMESTAMP AS valid_to,
    true AS current_flag
FROM changed
GROUP BY status_id
