SELECT
    p_partkey AS work_item_id,
    concat('Review manuals for: ', p_name) AS description,
    left(ltrim(p_partkey::VARCHAR, '-'), 1)::INT AS sla,
    'Manual Review' AS subject,
    1 + abs(p_partkey % 2) + (p_partkey >= 50)::INT AS priority_id,
    TIMESTAMP '2024-07-01' AS start_date,
    start_date + to_days(sla) AS target_date,
    NULL::TIMESTAMP AS completed_date,
    NULL::INT AS days_paused_for,
    NULL::TIMESTAMP AS paused_until_date,
    true AS is_new,
    p_partkey AS assigned_to
FROM part
