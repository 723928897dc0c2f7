-- uses: first_archived_rows
SELECT spot_id, observation_time, latitude, longitude, v['wave_height'] AS wave_height,
    v['wave_direction'] AS wave_direction, v['wave_period'] AS wave_period,
    v['swell_wave_height'] AS swell_wave_height, v['swell_wave_direction'] AS swell_wave_direction,
    v['swell_wave_period'] AS swell_wave_period, v['sea_surface_temperature'] AS sea_surface_temperature
FROM first_archived_rows
WHERE feed = 'marine_history'
