WITH fact AS (FROM {{fact_merge_timespan}}),
active AS (SELECT nullif(unnest([start_date_key, end_date_key]), -1) AS day FROM fact)
SELECT days.*, coalesce(begun.stays, 0) AS stays_begun, coalesce(ended.stays, 0) AS stays_ended
FROM (SELECT start_date_key AS date_key, count(*) AS stays FROM fact GROUP BY ALL) AS begun
FULL JOIN (SELECT end_date_key AS date_key, count(*) AS stays FROM fact GROUP BY ALL) AS ended
    USING (date_key)
RIGHT JOIN {{date_dimension}} AS days USING (date_key)
WHERE days.date_key = -1
    OR days.date_key BETWEEN (SELECT min(day) FROM active) AND (SELECT max(day) FROM active)
