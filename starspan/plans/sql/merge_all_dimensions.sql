WITH versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY dimension_name, id) AS is_first
    FROM {{all_versions}}
)
SELECT
    dimension_name,
    loaded_at,
    count(*) FILTER (valid_from = loaded_at AND is_first) AS new_keys,
    count(*) FILTER (valid_from = loaded_at AND NOT is_first) AS new_versions,
    count(*) AS total_rows,
    count(*) FILTER (opened_current AND (valid_to IS NULL OR valid_to > loaded_at)) AS current_rows
FROM (SELECT DISTINCT dimension_name, valid_from AS loaded_at FROM versions)
JOIN versions USING (dimension_name)
WHERE valid_from <= loaded_at
GROUP BY ALL
