FROM {{load_warehouse}}
WHERE start_ts <= '2024-04-16 09:00:00' AND (end_ts IS NULL OR end_ts > '2024-04-16 09:00:00')
