SELECT child_table, spot_id::VARCHAR AS missing_key, count(*) AS row_count
FROM (
    SELECT 'spot_profiles' AS child_table, spot_id FROM spot_profiles
    UNION ALL SELECT 'direction_windows', spot_id FROM direction_windows
    UNION ALL SELECT 'weather_hours', spot_id FROM weather_hours
    UNION ALL SELECT 'marine_hours', spot_id FROM marine_hours
    UNION ALL SELECT 'forecast_history', spot_id FROM forecast_history
    UNION ALL SELECT 'daylight_days', spot_id FROM daylight_days
    UNION ALL SELECT 'tide_stations', spot_id FROM tide_stations
    UNION ALL SELECT 'buoy_readings', spot_id FROM buoy_readings
) ANTI JOIN surf_spots USING (spot_id)
GROUP BY ALL
UNION ALL
SELECT 'tide_levels', tide_station_id, count(*)
FROM tide_levels ANTI JOIN tide_stations USING (tide_station_id)
GROUP BY ALL
