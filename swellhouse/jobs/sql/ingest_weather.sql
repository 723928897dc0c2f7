-- uses: hourly_response_rows
SELECT * EXCLUDE (id, response_id)
FROM (
    SELECT spot_id, observation_time, latitude, longitude, elevation,
        v['temperature_2m'] AS temperature_2m, v['apparent_temperature'] AS apparent_temperature,
        v['dew_point_2m'] AS dew_point_2m, v['relative_humidity_2m'] AS relative_humidity_2m,
        v['precipitation'] AS precipitation, v['rain'] AS rain, v['showers'] AS showers, v['snowfall'] AS snowfall,
        v['weather_code']::INT AS weather_code, v['cloud_cover'] AS cloud_cover,
        v['cloud_cover_low'] AS cloud_cover_low, v['cloud_cover_mid'] AS cloud_cover_mid,
        v['cloud_cover_high'] AS cloud_cover_high, v['wind_speed_10m'] AS wind_speed_10m,
        v['wind_direction_10m'] AS wind_direction_10m, v['wind_gusts_10m'] AS wind_gusts_10m,
        v['pressure_msl'] AS pressure_msl, v['surface_pressure'] AS surface_pressure, v['visibility'] AS visibility,
        ingested_at, response_id
    FROM hourly_response_rows WHERE feed = 'weather'
    UNION ALL BY NAME
    FROM weather_hours
)
QUALIFY row_number() OVER (
    PARTITION BY spot_id, observation_time
        ORDER BY id IS NULL DESC, ingested_at DESC, coalesce(id, response_id) DESC) = 1
