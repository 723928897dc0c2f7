-- uses: stage_weather, stage_daylight
WITH local_hours AS (
    SELECT spot_id, observation_time, timezone AS spot_zone,
        timezone(timezone, timezone('UTC', observation_time)) AS local_observation_time,
        local_observation_time::DATE AS observation_date
    FROM stage_weather JOIN surf_spots USING (spot_id)
)
SELECT spot_id, observation_time, local_observation_time, observation_date AS local_date,
    first_light, sunrise, sunset, last_light,
    timezone(spot_zone, timezone('UTC', first_light)) AS first_light_local,
    timezone(spot_zone, timezone('UTC', sunrise)) AS sunrise_local,
    timezone(spot_zone, timezone('UTC', sunset)) AS sunset_local,
    timezone(spot_zone, timezone('UTC', last_light)) AS last_light_local,
    (local_observation_time BETWEEN sunrise_local AND sunset_local) IS TRUE AS is_daylight,
    (local_observation_time BETWEEN first_light_local AND last_light_local) IS TRUE AS is_surfable_light
FROM local_hours LEFT JOIN stage_daylight USING (spot_id, observation_date)
