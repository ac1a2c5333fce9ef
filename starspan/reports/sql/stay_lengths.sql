-- Every stay's length in seconds; null if it had not ended when the report day closed.
SELECT *, if(end_ts <= '2024-07-01', date_diff('second', start_ts, end_ts), NULL) AS seconds
FROM {{stays}}
