WITH completions AS (
    SELECT
        completed_day + INTERVAL 7 MONTH AS shifted,
        year(shifted) AS fiscal_year,
        quarter(shifted) AS fiscal_quarter,
        month(shifted) AS fiscal_month,
        greatest(completed_day - target_day, 0) AS days_late
    FROM {{items}}
    WHERE completed_day IS NOT NULL AND target_day IS NOT NULL
)
SELECT
    CASE grouping(fiscal_year, fiscal_quarter, fiscal_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS rollup_level,
    coalesce(fiscal_year, 0)::INT AS financial_year,
    coalesce(fiscal_quarter, 0)::INT AS financial_quarter,
    coalesce(fiscal_month, 0)::INT AS financial_month,
    count(*) AS completed_items,
    count(*) FILTER (days_late > 0) AS late_items,
    sum(days_late)::BIGINT AS days_over_sla,
    1 - late_items / completed_items AS on_time_share
FROM completions
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, fiscal_month)
HAVING completed_items > 0
