-- What differs between two tables of member states, named "earlier" and "later".
WITH differing AS (
    SELECT true AS is_new, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT false, * FROM (FROM earlier EXCEPT FROM later)
)
SELECT
    table_name, member_id, from_ts, status_id,
    if(count(*) OVER same_row = 2, 'changed', if(is_new, 'added', 'removed')) AS effect,
    to_ts, is_current, manager_valid_from, staff_valid_from, location_valid_from
FROM differing
WINDOW same_row AS (PARTITION BY table_name, member_id, from_ts, status_id)
QUALIFY is_new = max(is_new) OVER same_row
