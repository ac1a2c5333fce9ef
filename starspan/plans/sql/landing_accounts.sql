-- Every batch after a clean load, once the files of the loaded ones have been removed.
SELECT
    loaded_at,
    if(raw_rows IS NULL, 'pending', 'loaded') AS outcome,
    if(raw_rows IS NULL, landed, 0) AS waiting_rows,
    coalesce(COLUMNS(['raw_rows', 'rejected_rows', 'item_versions', 'stay_count', 'open_stays']), 0)
FROM (SELECT loaded_at, count(*) AS landed FROM {{landed_rows}} GROUP BY ALL)
LEFT JOIN {{batch_accounts}} USING (loaded_at)
