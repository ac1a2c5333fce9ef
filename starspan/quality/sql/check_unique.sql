SELECT
    table_name, loaded_at, key_value,
    count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows
FROM {{keyed_rows}}
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
