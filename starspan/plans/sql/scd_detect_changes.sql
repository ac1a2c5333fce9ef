WITH folded AS (
    SELECT * REPLACE (
        lower(rtrim(forename, ' ')) AS forename,
        lower(rtrim(surname, ' ')) AS surname,
        lower(rtrim(image_url, ' ')) AS image_url
    )
    FROM {{employee_snapshots}}
), compared AS (
    SELECT
        this.staff_id,
        this.loaded_at,
        prior.loaded_at IS NULL AS is_new,
        nullif(concat_ws(
            ',',
            if(this.forename IS DISTINCT FROM prior.forename, 'forename', NULL),
            if(this.surname IS DISTINCT FROM prior.surname, 'surname', NULL),
            if(this.role_id IS DISTINCT FROM prior.role_id, 'role_id', NULL),
            if(this.start_date IS DISTINCT FROM prior.start_date, 'start_date', NULL),
            if(this.end_date IS DISTINCT FROM prior.end_date, 'end_date', NULL),
            if(this.manager_id IS DISTINCT FROM prior.manager_id, 'manager_id', NULL)
        ), '') AS type2,
        if(this.image_url IS DISTINCT FROM prior.image_url, 'image_url', NULL) AS type1
    FROM folded AS this
    ASOF LEFT JOIN folded AS prior
        ON this.staff_id = prior.staff_id AND this.loaded_at > prior.loaded_at
)
SELECT
    staff_id,
    loaded_at,
    CASE
        WHEN is_new THEN 'new'
        WHEN type1 IS NOT NULL AND type2 IS NOT NULL THEN 'both'
        WHEN type1 IS NOT NULL THEN 'type1'
        WHEN type2 IS NOT NULL THEN 'type2'
        ELSE 'unchanged'
    END AS change_kind,
    if(is_new, NULL, nullif(concat_ws(',', type2, type1), '')) AS changed_columns
FROM compared
