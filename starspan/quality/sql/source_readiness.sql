WITH landed AS (SELECT DISTINCT * FROM {{landed_rows}}),
needs AS (
    SELECT DISTINCT
        lower(rtrim(system_name, ' ')) AS system_name,
        lower(rtrim(raw_table, ' ')) AS needed,
        unnest((SELECT list(DISTINCT loaded_at) FROM landed)) AS loaded_at
    FROM system_table_map
    WHERE system_name IS NOT NULL
)
SELECT
    system_name,
    needs.loaded_at,
    count(needed)::INT AS mapped_tables,
    count(table_name)::INT AS filled_tables,
    mapped_tables = filled_tables AS is_ready,
    string_agg(needed, ',' ORDER BY needed) FILTER (table_name IS NULL) AS missing_tables
FROM needs
LEFT JOIN landed ON table_name = needed AND landed.loaded_at = needs.loaded_at
GROUP BY system_name, needs.loaded_at
