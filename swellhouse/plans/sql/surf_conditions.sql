-- uses: stage_weather, stage_marine, wind_shore_classes, swell_alignment, local_light_flags, tide_rate_phase
SELECT spot_id, observation_time, spot_name, timezone, air_temperature_c, precipitation_mm, cloud_cover_pct,
    visibility_m, wind_speed_kmh, wind_direction_deg, wind_gusts_kmh, break_orientation_deg,
    COLUMNS('^(wave|wind_wave|swell)_(height_m|direction_deg|period_s|peak_period_s)$'), sea_surface_temperature_c,
    offshore_wind_direction_deg, wind_relative_angle_deg, wind_condition, swell_direction_alignment_deg,
    local_observation_time, local_date, water_level_m, tide_rate_m_per_hour, tide_phase,
    COLUMNS('^(first_light|sunrise|sunset|last_light)(_local)?$'), is_daylight, is_surfable_light
FROM stage_weather
JOIN stage_marine USING (spot_id, observation_time)
JOIN surf_spots USING (spot_id)
JOIN spot_profiles USING (spot_id)
JOIN wind_shore_classes USING (spot_id, observation_time)
JOIN (SELECT * EXCLUDE (swell_direction_deg) FROM swell_alignment) USING (spot_id, observation_time)
JOIN local_light_flags USING (spot_id, observation_time)
LEFT JOIN tide_rate_phase USING (spot_id, observation_time)
