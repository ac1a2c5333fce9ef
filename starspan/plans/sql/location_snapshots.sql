-- The office rows that are their id's only distinct row in their batch.
SELECT * FROM (SELECT DISTINCT * FROM raw_location WHERE location_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY location_id, loaded_at) = 1
