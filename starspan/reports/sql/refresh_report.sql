-- What refreshes did to the daily table, from "states": all its rows after each batch (loaded_at).
WITH batches AS (
    SELECT loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_at FROM {{ready_batches}}
), earlier AS (
    SELECT states.* REPLACE (next_at AS loaded_at)
    FROM states JOIN batches USING (loaded_at)
    WHERE next_at IS NOT NULL
)
SELECT
    loaded_at,
    report_date,
    count(*) FILTER (earlier.start_ts IS NULL) AS inserted_rows,
    count(*) FILTER (
        earlier.start_ts IS NOT NULL AND later.start_ts IS NOT NULL AND earlier IS DISTINCT FROM later
    ) AS updated_rows,
    count(*) FILTER (later.start_ts IS NULL) AS deleted_rows,
    count(later.start_ts) AS item_count,
    count(*) FILTER (later.is_overdue) AS overdue_count,
    coalesce(sum(later.days_over_sla), 0)::BIGINT AS days_over_sla
FROM earlier
FULL JOIN states AS later USING (loaded_at, work_item_id, report_date)
GROUP BY ALL
HAVING inserted_rows + updated_rows + deleted_rows > 0
