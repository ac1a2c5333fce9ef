WITH staff AS (
    SELECT 'raw_employee' AS table_name, * FROM raw_employee
    UNION ALL
    SELECT 'raw_manager', * FROM raw_manager
), counts AS (
    SELECT
        'raw_work_item' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(work_item_id) AS "work_item_id not_null",
        count(*) - count(description) AS "description not_null",
        count(*) - count(sla) AS "sla not_null",
        count(*) - count(subject) AS "subject not_null",
        count(*) - count(priority_id) AS "priority_id not_null",
        count(*) - count(assigned_to) AS "assigned_to not_null",
        count(*) FILTER (length(rtrim(description, ' ')) > 256) AS "description max_length",
        count(*) FILTER (length(rtrim(subject, ' ')) > 256) AS "subject max_length",
        count(*) FILTER (sla NOT BETWEEN 0 AND 255) AS "sla range",
        count(*) FILTER (priority_id NOT BETWEEN 0 AND 255) AS "priority_id range",
        count(*) FILTER (days_paused_for NOT BETWEEN 0 AND 255) AS "days_paused_for range"
    FROM raw_work_item
    UNION ALL BY NAME
    SELECT
        'raw_state_history' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(work_item_id) AS "work_item_id not_null",
        count(*) - count(status_id) AS "status_id not_null",
        count(*) - count(location_id) AS "location_id not_null",
        count(*) - count(start_date) AS "start_date not_null",
        count(*) FILTER (status_id NOT BETWEEN 0 AND 255) AS "status_id range",
        count(*) FILTER (location_id NOT BETWEEN 0 AND 255) AS "location_id range"
    FROM raw_state_history
    UNION ALL BY NAME
    SELECT
        table_name,
        count(loaded_at) AS rows_checked,
        count(loaded_at) - count(staff_id) AS "staff_id not_null",
        count(*) FILTER (length(rtrim(forename, ' ')) > 20) AS "forename max_length",
        count(*) FILTER (length(rtrim(surname, ' ')) > 20) AS "surname max_length",
        count(*) FILTER (length(rtrim(initials, ' ')) > 3) AS "initials max_length",
        count(*) FILTER (length(rtrim(image_url, ' ')) > 150) AS "image_url max_length"
    FROM (VALUES ('raw_employee'), ('raw_manager')) AS lists (table_name)
    LEFT JOIN staff USING (table_name)
    GROUP BY table_name
    UNION ALL BY NAME
    SELECT
        'raw_staff_role' AS table_name,
        count(*) AS rows_checked,
        count(*) FILTER (length(rtrim(role_name, ' ')) > 75) AS "role_name max_length"
    FROM raw_staff_role
    UNION ALL BY NAME
    SELECT
        'raw_location' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(location_id) AS "location_id not_null",
        count(*) FILTER (length(rtrim(office_name, ' ')) > 100) AS "office_name max_length"
    FROM raw_location
    UNION ALL BY NAME
    SELECT
        'raw_status' AS table_name,
        count(*) AS rows_checked,
        count(*) FILTER (length(rtrim(description, ' ')) > 100) AS "description max_length"
    FROM raw_status
)
SELECT
    table_name,
    split_part(rule, ' ', 1) AS column_name,
    split_part(rule, ' ', 2) AS rule_name,
    rows_checked,
    violations
FROM (UNPIVOT counts ON COLUMNS('.* .*') INTO NAME rule VALUE violations)
