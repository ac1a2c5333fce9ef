-- The batches of which all eight raw tables have rows.
SELECT loaded_at FROM {{landed_rows}} GROUP BY ALL HAVING count(DISTINCT table_name) = 8
