WITH tested AS (
    SELECT
        *,
        description ILIKE '%refund%' OR contains(description, '90%') AS in_description,
        subject ILIKE 'café%' AS in_subject
    FROM {{items}}
    WHERE description NOT ILIKE 'test entry%'
        AND (completed_date IS NULL OR completed_date > target_date)
)
SELECT
    work_item_id, subject, description, assigned_to,
    if(in_description, if(in_subject, 'both', 'description'), 'subject') AS matched_in
FROM tested
WHERE in_description OR in_subject
