SELECT spot_id, observation_time, id, latitude, longitude, elevation,
    temperature_2m AS air_temperature_c, apparent_temperature AS apparent_temperature_c,
    dew_point_2m AS dew_point_c, relative_humidity_2m AS relative_humidity_pct,
    precipitation AS precipitation_mm, rain AS rain_mm, showers AS showers_mm, snowfall AS snowfall_cm,
    weather_code, COLUMNS('^cloud_cover.*') AS '\0_pct',
    wind_speed_10m AS wind_speed_kmh, wind_direction_10m AS wind_direction_deg, wind_gusts_10m AS wind_gusts_kmh,
    COLUMNS('.*pressure.*') AS '\0_hpa', visibility AS visibility_m, ingested_at
FROM weather_hours
QUALIFY row_number() OVER (PARTITION BY spot_id, observation_time ORDER BY ingested_at DESC, id DESC) = 1
