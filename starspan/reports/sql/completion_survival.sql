WITH watched AS (
    SELECT
        priority_id,
        (completed_day <= '2024-06-30') IS TRUE AS is_done,
        (if(is_done, completed_day, DATE '2024-06-30') - start_day)::INT AS age_days
    FROM {{items}}
    WHERE start_day <= '2024-06-30' AND (completed_day < start_day) IS NOT TRUE
), ages AS (
    SELECT
        priority_id,
        age_days,
        (sum(count(*)) OVER (PARTITION BY priority_id ORDER BY age_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_done) AS completed,
        count(*) FILTER (NOT is_done) AS censored
    FROM watched
    GROUP BY priority_id, age_days
)
SELECT
    *,
    product(1 - completed / at_risk) OVER (PARTITION BY priority_id ORDER BY age_days) AS survival
FROM ages
