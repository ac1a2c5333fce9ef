WITH people AS (FROM raw_manager)
FROM {{shaped_staff}}
