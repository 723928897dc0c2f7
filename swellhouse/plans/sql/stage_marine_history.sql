-- uses: backfill_marine_history
FROM backfill_marine_history AS staged (spot_id, observation_time, latitude, longitude, wave_height_m,
    wave_direction_deg, wave_period_s, swell_height_m, swell_direction_deg, swell_period_s, sea_surface_temperature_c)
