WITH fact AS (FROM {{fact_merge_timespan}})
SELECT times.*, coalesce(begun.stays, 0) AS stays_begun, coalesce(ended.stays, 0) AS stays_ended
FROM (SELECT start_time_key AS time_key, count(*) AS stays FROM fact GROUP BY ALL) AS begun
FULL JOIN (SELECT end_time_key AS time_key, count(*) AS stays FROM fact GROUP BY ALL) AS ended
    USING (time_key)
RIGHT JOIN {{time_dimension}} AS times USING (time_key)
