-- uses: station_choice, active_tide_stations
SELECT spot_id, 'EXISTING' AS outcome, tide_station_id, station_name, distance_to_spot_km, chart_datum
FROM active_tide_stations SEMI JOIN surf_spots USING (spot_id)
UNION ALL
SELECT spot_id,
    CASE WHEN tide_station_id IS NULL THEN 'NO_STATION'
        WHEN tide_station_id IN (SELECT tide_station_id FROM tide_stations)
            OR spot_id > min(spot_id) OVER (PARTITION BY tide_station_id) THEN 'TAKEN'
        ELSE 'CREATED' END,
    tide_station_id, station_name, distance_to_spot_km, chart_datum
FROM surf_spots ANTI JOIN active_tide_stations USING (spot_id) LEFT JOIN station_choice USING (spot_id)
