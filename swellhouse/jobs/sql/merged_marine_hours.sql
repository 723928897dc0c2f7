-- uses: hourly_response_rows
SELECT * EXCLUDE (id)
FROM (
    SELECT spot_id, observation_time, latitude, longitude, elevation,
        v['wave_height'] AS wave_height, v['wave_direction'] AS wave_direction, v['wave_period'] AS wave_period,
        v['wave_peak_period'] AS wave_peak_period, v['wind_wave_height'] AS wind_wave_height,
        v['wind_wave_direction'] AS wind_wave_direction, v['wind_wave_period'] AS wind_wave_period,
        v['wind_wave_peak_period'] AS wind_wave_peak_period, v['swell_wave_height'] AS swell_wave_height,
        v['swell_wave_direction'] AS swell_wave_direction, v['swell_wave_period'] AS swell_wave_period,
        v['swell_wave_peak_period'] AS swell_wave_peak_period, v['sea_surface_temperature'] AS sea_surface_temperature,
        v['sea_level_height_msl'] AS sea_level_height_msl, v['ocean_current_velocity'] AS ocean_current_velocity,
        v['ocean_current_direction'] AS ocean_current_direction, ingested_at, response_id
    FROM hourly_response_rows WHERE feed = 'marine'
    UNION ALL BY NAME
    FROM marine_hours
)
QUALIFY row_number() OVER (
    PARTITION BY spot_id, observation_time
        ORDER BY id IS NULL DESC, ingested_at DESC, coalesce(id, response_id) DESC) = 1
