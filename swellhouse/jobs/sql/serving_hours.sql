-- uses: hourly_fact, daily_fact
SELECT spot_id, observation_time, spot_name, timezone, local_observation_time, local_date,
    COLUMNS('^(wave|swell)_(height_m|direction_deg|period_s)$'), wind_speed_kmh, wind_gusts_kmh, wind_condition,
    COLUMNS('(wind|swell|tide).*_index$'), surf_index, surf_quality_band, daily_surf_index, daily_quality,
    sea_surface_temperature_c, tide_phase, water_level_m, is_daylight, true AS is_surfable_light
FROM hourly_fact
JOIN (
    SELECT spot_id, local_date, surf_index_avg AS daily_surf_index, surf_quality_band AS daily_quality FROM daily_fact
) USING (spot_id, local_date)
