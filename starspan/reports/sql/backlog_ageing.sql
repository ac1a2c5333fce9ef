WITH unfinished AS (
    SELECT
        *,
        DATE '2024-06-30' - start_day AS age,
        CASE
            WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89' ELSE '90+'
        END AS age_band
    FROM {{items}}
    WHERE start_day <= '2024-06-30' AND (completed_day IS NULL OR completed_day > '2024-06-30')
), grid AS (
    SELECT DISTINCT priority_id, unnest(['0-6', '7-29', '30-89', '90+']) AS age_band FROM unfinished
)
SELECT
    priority_id,
    age_band,
    count(age) AS item_count,
    count(*) FILTER (target_day < '2024-06-30') AS overdue_count,
    max(age)::INT AS oldest_days
FROM grid
LEFT JOIN unfinished USING (priority_id, age_band)
GROUP BY ALL
