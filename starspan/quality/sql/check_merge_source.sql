WITH cells AS (
    SELECT
        *,
        unnest(json_keys(content)) AS column_name,
        generate_subscripts(json_keys(content), 1) AS column_no
    FROM {{keyed_rows}}
    WHERE key_value IS NOT NULL AND table_name IN (
        'raw_work_item', 'raw_employee', 'raw_manager', 'raw_location', 'raw_status'
    )
), disputed AS (
    SELECT
        table_name, loaded_at, key_value, column_name, column_no,
        count(DISTINCT content) AS distinct_rows
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT json_extract(content, column_name)::VARCHAR) > 1
)
SELECT
    table_name,
    loaded_at,
    key_value AS business_key,
    distinct_rows,
    string_agg(column_name, ',' ORDER BY column_no) AS conflict_columns
FROM disputed
GROUP BY ALL
