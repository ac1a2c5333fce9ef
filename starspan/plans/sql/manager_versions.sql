-- The stored manager dimension.
WITH people AS (FROM {{manager_snapshots}}),
staged AS (SELECT *, NULL::BIGINT AS manager_sk FROM {{shaped_staff}})
SELECT * EXCLUDE (manager_sk) FROM {{staff_versions}}
