WITH requests AS (
    SELECT spot_id, unnest(['weather', 'marine', 'daylight', 'forecast']) AS feed, NULL AS tide_station_id
        FROM surf_spots
    UNION ALL
    SELECT spot_id, 'tides', min(tide_station_id) FROM tide_stations WHERE is_active GROUP BY spot_id
    UNION ALL
    SELECT spot_id, 'stations', NULL FROM surf_spots ANTI JOIN (FROM tide_stations WHERE is_active) USING (spot_id)
)
SELECT spot_id, feed, DATE '2025-03-31' AS start_date, DATE '2025-04-07' AS end_date, latitude, longitude,
    tide_station_id, left(tide_station_id, nullif(instr(tide_station_id, '/'), 0) - 1) AS source_code,
    substr(tide_station_id, nullif(instr(tide_station_id, '/'), 0) + 1) AS station_code
FROM requests JOIN surf_spots USING (spot_id)
