-- uses: first_archived_rows
SELECT spot_id, observation_time, latitude, longitude, v['temperature_2m'] AS temperature_2m,
    v['precipitation'] AS precipitation, v['cloud_cover'] AS cloud_cover, v['visibility'] AS visibility,
    v['wind_speed_10m'] AS wind_speed_10m, v['wind_direction_10m'] AS wind_direction_10m,
    v['wind_gusts_10m'] AS wind_gusts_10m
FROM first_archived_rows
WHERE feed = 'weather_history'
