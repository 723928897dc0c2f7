-- uses: scored_conditions, complete_days
SELECT spot_id, observation_time, spot_name, timezone, local_observation_time, local_date,
    COLUMNS('^(wave|swell)_(height_m|direction_deg|period_s)$'), wind_speed_kmh, wind_direction_deg, wind_gusts_kmh,
    wind_condition, sea_surface_temperature_c, water_level_m, tide_phase, is_daylight,
    COLUMNS('(wind|swell|size).*_index$'), tide_position, tide_index, surf_index, surf_quality_band,
    last_reliable_tide_observation_time
FROM scored_conditions JOIN complete_days USING (spot_id, local_date)
WHERE is_complete AND is_surfable_light
