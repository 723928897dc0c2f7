-- uses: stage_weather_history, stage_marine_history
SELECT spot_id, observation_time, spot_name,
    weather.* EXCLUDE (spot_id, observation_time, latitude, longitude),
    sea.* EXCLUDE (spot_id, observation_time, latitude, longitude),
    spot_profiles.* EXCLUDE (spot_id, source, scoring)
FROM stage_weather_history AS weather
JOIN stage_marine_history AS sea USING (spot_id, observation_time)
JOIN surf_spots USING (spot_id)
JOIN spot_profiles USING (spot_id)
