-- A table named "periods" with the calendar keys of its start_ts and end_ts.
SELECT
    *,
    if(start_ts::DATE BETWEEN '1970-01-01' AND '2050-12-30', strftime(start_ts, '%Y%m%d')::INT, -1)
        AS start_date_key,
    coalesce(strftime(start_ts, '%H%M%S')::INT, -1) AS start_time_key,
    if(end_ts::DATE BETWEEN '1970-01-01' AND '2050-12-30', strftime(end_ts, '%Y%m%d')::INT, -1)
        AS end_date_key,
    coalesce(strftime(end_ts, '%H%M%S')::INT, -1) AS end_time_key
FROM periods
