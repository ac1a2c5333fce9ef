-- The versions of a table named "staged", which has a staff dimension's columns and a manager_sk.
WITH compared AS (
    SELECT
        *,
        row(
            lower(rtrim(staff_name, ' ')), lower(rtrim(role_name, ' ')),
            start_date, end_date, manager_sk
        ) AS tracked,
        lower(rtrim(image_url, ' ')) AS image
    FROM staged
), marked AS (
    SELECT
        *,
        tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens,
        image IS DISTINCT FROM lag(image) OVER in_order AS overwrites
    FROM compared
    WINDOW in_order AS (PARTITION BY staff_id ORDER BY loaded_at)
)
SELECT
    row_number() OVER (ORDER BY loaded_at, staff_id) AS staff_sk,
    staff_id,
    staff_name,
    role_name,
    (
        SELECT later.image_url FROM marked AS later
        WHERE later.staff_id = marked.staff_id
            AND (later.overwrites OR later.loaded_at = marked.loaded_at)
        ORDER BY later.loaded_at DESC LIMIT 1
    ) AS image_url,
    start_date,
    end_date,
    manager_sk,
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY staff_id ORDER BY loaded_at) AS valid_to,
    marked.current_flag AS opened_current,
    marked.current_flag AND valid_to IS NULL AS current_flag
FROM marked
WHERE opens
