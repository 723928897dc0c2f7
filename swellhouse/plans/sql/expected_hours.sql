-- uses: stage_daylight
SELECT spot_id, observation_date AS local_date, observation_time
FROM (
    SELECT spot_id, observation_date, first_light, last_light, unnest(generate_series(
        timezone('UTC', timezone(surf_spots.timezone, observation_date::TIMESTAMP)),
        timezone('UTC', timezone(surf_spots.timezone, observation_date + INTERVAL 1 DAY)) - INTERVAL 1 HOUR,
        INTERVAL 1 HOUR)) AS observation_time
    FROM stage_daylight JOIN surf_spots USING (spot_id)
)
WHERE observation_time BETWEEN first_light AND last_light
