WITH people AS (
    FROM raw_employee AS person
    SEMI JOIN raw_work_item AS item
        ON item.assigned_to = person.staff_id AND item.loaded_at = person.loaded_at
)
FROM {{shaped_staff}}
