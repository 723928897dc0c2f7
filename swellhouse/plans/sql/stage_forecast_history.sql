SELECT spot_id, observation_time, forecast_horizon_days, id, latitude, longitude,
    temperature_2m AS air_temperature_c, wind_speed_10m AS wind_speed_kmh, wind_direction_10m AS wind_direction_deg,
    wind_gusts_10m AS wind_gusts_kmh, precipitation AS precipitation_mm, cloud_cover AS cloud_cover_pct, ingested_at
FROM forecast_history
QUALIFY row_number() OVER (
    PARTITION BY spot_id, observation_time, forecast_horizon_days ORDER BY ingested_at DESC, id DESC) = 1
