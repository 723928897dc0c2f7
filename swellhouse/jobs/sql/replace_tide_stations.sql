-- uses: latest_station_answers, station_choice, active_tide_stations
WITH switches AS (
    SELECT choice.*, retired.tide_station_id AS retired_id, choice.spot_id IN (
        SELECT spot_id FROM tide_stations WHERE NOT is_active AND coalesce(valid_to > '2025-04-01', true)) AS blocked
    FROM (FROM station_choice QUALIFY spot_id = min(spot_id) OVER (PARTITION BY tide_station_id)) AS choice
    JOIN latest_station_answers USING (spot_id)
    JOIN (FROM tide_stations WHERE is_active QUALIFY count(*) OVER (PARTITION BY spot_id) = 1)
        AS retired USING (spot_id)
    WHERE coalesce(valid_from < '2025-04-01', true) AND coalesce(valid_to > '2025-04-01', true)
        AND NOT list_contains(json_extract_string(doc, '$[*].id'), retired.tide_station_id)
        AND choice.tide_station_id NOT IN (SELECT tide_station_id FROM tide_stations)
)
SELECT tide_station_id, spot_id, station_name, distance_to_spot_km, chart_datum,
    is_active AND blocked IS NOT false AS is_active, valid_from,
    if(NOT blocked, TIMESTAMP '2025-04-01', valid_to) AS valid_to,
    CASE blocked WHEN true THEN 'BLOCKED' WHEN false THEN 'CLOSED' ELSE 'KEPT' END AS action
FROM tide_stations LEFT JOIN (SELECT retired_id, blocked FROM switches) ON retired_id = tide_station_id
UNION ALL
SELECT tide_station_id, spot_id, station_name, distance_to_spot_km, chart_datum, true, TIMESTAMP '2025-04-01', NULL,
    'OPENED'
FROM switches WHERE NOT blocked
