-- uses: stage_weather
SELECT spot_id, observation_time,
    fmod(break_orientation_deg + 180, 360) AS offshore_wind_direction_deg,
    abs(fmod(wind_direction_deg - offshore_wind_direction_deg + 180, 360) - 180) AS wind_relative_angle_deg,
    CASE WHEN wind_direction_deg IS NULL THEN 'UNKNOWN' WHEN wind_relative_angle_deg <= 45 THEN 'OFFSHORE'
        WHEN wind_relative_angle_deg <= 135 THEN 'CROSS_SHORE' ELSE 'ONSHORE' END AS wind_condition
FROM stage_weather JOIN spot_profiles USING (spot_id)
