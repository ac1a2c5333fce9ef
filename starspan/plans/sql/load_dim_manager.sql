SELECT * EXCLUDE (opened_current) FROM {{manager_versions}}
