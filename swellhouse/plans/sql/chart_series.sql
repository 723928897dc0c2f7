-- uses: hourly_fact
SELECT spot_id, observation_time, unnest(['Wave height', 'Swell height', 'Surf Index', 'Wind', 'Gusts']) AS series,
    local_date, local_observation_time,
    unnest([wave_height_m, swell_height_m, surf_index, wind_speed_kmh, wind_gusts_kmh]) AS series_value,
    unnest([NULL, NULL, surf_quality_band, wind_condition, NULL]) AS annotation
FROM hourly_fact
