-- uses: stage_weather, stage_marine, surf_conditions, hourly_fact, daily_fact, spot_dimension, day_condition_texts
WITH counted AS (
    SELECT spot_id, spot_name,
        (SELECT count(*) FROM stage_weather WHERE spot_id = spot.spot_id) AS weather_rows,
        (SELECT count(*) FROM stage_marine WHERE spot_id = spot.spot_id) AS marine_rows,
        (SELECT count(*) FROM surf_conditions WHERE spot_id = spot.spot_id) AS condition_rows,
        (SELECT count(*) FROM hourly_fact WHERE spot_id = spot.spot_id) AS published_hours,
        (SELECT count(*) FROM daily_fact WHERE spot_id = spot.spot_id) AS published_days,
        (SELECT min(local_date) FROM daily_fact WHERE spot_id = spot.spot_id) AS local_date,
        (SELECT max(local_date) FROM daily_fact WHERE spot_id = spot.spot_id) AS last_date
    FROM surf_spots AS spot
)
SELECT spot_id, spot_name,
    CASE WHEN published_days > 0 THEN 'PUBLISHED'
        WHEN spot_id NOT IN (SELECT spot_id FROM spot_dimension) THEN 'NO_PROFILE'
        WHEN spot_id IN (SELECT spot_id FROM spot_profiles WHERE scoring IS NULL) THEN 'NO_SCORING'
        WHEN condition_rows = 0 THEN 'NO_CONDITIONS' ELSE 'INCOMPLETE' END AS status,
    weather_rows, marine_rows, condition_rows, published_hours, published_days, local_date AS first_date, last_date,
    wave_text, swell_text, period_text, water_text
FROM counted LEFT JOIN day_condition_texts USING (spot_id, local_date)
