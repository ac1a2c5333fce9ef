-- The work-item rows that are their id's only distinct row in their batch.
SELECT * FROM (SELECT DISTINCT * FROM raw_work_item)
QUALIFY count(*) OVER (PARTITION BY work_item_id, loaded_at) = 1
