SELECT spot_id, observation_time, id, latitude, longitude, elevation,
    wave_height AS wave_height_m, wave_direction AS wave_direction_deg, COLUMNS('^wave_.*period') AS '\0_s',
    wind_wave_height AS wind_wave_height_m, wind_wave_direction AS wind_wave_direction_deg,
    COLUMNS('^wind_wave_.*period') AS '\0_s',
    swell_wave_height AS swell_height_m, swell_wave_direction AS swell_direction_deg,
    COLUMNS('^swell_wave_(.*period)') AS 'swell_\1_s',
    sea_surface_temperature AS sea_surface_temperature_c, sea_level_height_msl,
    ocean_current_velocity AS ocean_current_velocity_ms, ocean_current_direction AS ocean_current_direction_deg,
    ingested_at
FROM marine_hours
QUALIFY row_number() OVER (PARTITION BY spot_id, observation_time ORDER BY ingested_at DESC, id DESC) = 1
