-- uses: backfill_weather_history
FROM backfill_weather_history AS staged (spot_id, observation_time, latitude, longitude, air_temperature_c,
    precipitation_mm, cloud_cover_pct, visibility_m, wind_speed_kmh, wind_direction_deg, wind_gusts_kmh)
