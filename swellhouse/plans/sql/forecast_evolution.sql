-- uses: stage_forecast_history, surf_conditions
WITH early AS (
    SELECT spot_id, observation_time, forecast_horizon_days, COLUMNS('.*_(c|kmh|deg|mm|pct)$') AS 'forecast_\0'
    FROM stage_forecast_history
)
SELECT spot_id, observation_time, forecast_horizon_days, surf_spots.spot_name, country, region,
    early.* EXCLUDE (spot_id, observation_time, forecast_horizon_days),
    air_temperature_c AS latest_forecast_air_temperature_c,
    COLUMNS('^wind_(speed_kmh|direction_deg|gusts_kmh)$') AS 'latest_forecast_\0',
    COLUMNS(['precipitation_mm', 'cloud_cover_pct']) AS 'latest_forecast_\0',
    forecast_air_temperature_c - air_temperature_c AS temperature_revision_c,
    abs(temperature_revision_c) AS temperature_absolute_revision_c,
    forecast_wind_speed_kmh - wind_speed_kmh AS wind_speed_revision_kmh,
    abs(wind_speed_revision_kmh) AS wind_speed_absolute_revision_kmh,
    forecast_wind_gusts_kmh - wind_gusts_kmh AS wind_gusts_revision_kmh,
    abs(wind_gusts_revision_kmh) AS wind_gusts_absolute_revision_kmh,
    forecast_precipitation_mm - precipitation_mm AS precipitation_revision_mm,
    abs(precipitation_revision_mm) AS precipitation_absolute_revision_mm,
    forecast_cloud_cover_pct - cloud_cover_pct AS cloud_cover_revision_pct,
    abs(cloud_cover_revision_pct) AS cloud_cover_absolute_revision_pct
FROM early JOIN surf_conditions USING (spot_id, observation_time) JOIN surf_spots USING (spot_id)
