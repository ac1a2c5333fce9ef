WITH RECURSIVE people AS (FROM {{managers}}),
lines AS (
    SELECT staff_id, if(manager_id IN (SELECT staff_id FROM people), manager_id, NULL) AS boss
    FROM people
), walks AS (
    SELECT staff_id, [staff_id] AS path, boss FROM lines
    UNION ALL
    SELECT walks.staff_id, list_append(path, lines.staff_id), lines.boss
    FROM walks JOIN lines ON lines.staff_id = walks.boss
    WHERE NOT list_contains(path, lines.staff_id)
)
SELECT
    staff_id,
    path[-1] AS ancestor_id,
    (len(path) - 1)::INT AS depth,
    boss IS NULL AS ancestor_is_top,
    bool_or(boss IS NULL) OVER (PARTITION BY staff_id) AS reaches_top
FROM walks
