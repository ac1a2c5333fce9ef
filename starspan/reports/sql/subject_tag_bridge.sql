WITH pieces AS (
    SELECT
        work_item_id,
        lower(trim(unnest(string_split(subject, ',')), ' ')) AS tag,
        generate_subscripts(string_split(subject, ','), 1) AS piece_no
    FROM {{items}}
)
SELECT
    work_item_id,
    tag,
    (row_number() OVER (PARTITION BY work_item_id ORDER BY min(piece_no)))::INT AS tag_position,
    1 / count(*) OVER (PARTITION BY work_item_id) AS weight
FROM pieces
WHERE tag <> ''
GROUP BY work_item_id, tag
