-- uses: stage_weather, stage_marine, wind_shore_classes
SELECT spot_id, observation_time, stage_weather.id AS weather_id, stage_marine.id AS marine_id, wind_speed_kmh,
    wind_direction_deg, wind_condition, wave_height_m, swell_height_m, swell_period_s, swell_direction_deg
FROM stage_weather
JOIN stage_marine USING (spot_id, observation_time)
JOIN wind_shore_classes USING (spot_id, observation_time)
SEMI JOIN surf_spots USING (spot_id)
