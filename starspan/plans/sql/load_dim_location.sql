WITH changed AS (
    SELECT *, row(lower(rtrim(office_name, ' ')), lower(rtrim(city, ' '))) AS tracked
    FROM {{location_snapshots}}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY location_id ORDER BY loaded_at)
)
SELECT
    row_number() OVER (ORDER BY loaded_at, location_id) AS location_sk,
    location_id,
    office_name,
    city,
    NULL::VARCHAR AS county,
    NULL::VARCHAR AS office_postcode,
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY location_id ORDER BY loaded_at) AS valid_to,
    valid_to IS NULL AS current_flag
FROM changed
