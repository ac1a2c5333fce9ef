-- The status rows that are their id's only distinct row in their batch.
SELECT * FROM (SELECT DISTINCT * FROM raw_status)
QUALIFY count(*) OVER (PARTITION BY status_id, loaded_at) = 1
