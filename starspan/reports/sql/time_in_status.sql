SELECT
    location_id,
    status_id,
    count(seconds) AS ended_stays,
    count(*) - ended_stays AS running_stays,
    coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(ended_stays * 50 + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(ended_stays * 90 + 99) // 100] AS p90_seconds
FROM {{stay_lengths}}
GROUP BY location_id, status_id
