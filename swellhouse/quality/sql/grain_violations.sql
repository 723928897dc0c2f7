-- uses: surf_conditions, buoy_wave_conditions
SELECT *, count(*) AS row_count
FROM (
    SELECT 'weather_hours' AS model, spot_id, observation_time FROM weather_hours
    UNION ALL SELECT 'marine_hours', spot_id, observation_time FROM marine_hours
    UNION ALL SELECT 'surf_conditions', spot_id, observation_time FROM surf_conditions
    UNION ALL SELECT 'buoy_wave_conditions', spot_id, observation_time FROM buoy_wave_conditions
)
GROUP BY ALL
HAVING row_count > 1
