-- The employee rows that are their id's only distinct row in their batch.
SELECT * FROM (SELECT DISTINCT * FROM raw_employee WHERE staff_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY staff_id, loaded_at) = 1
