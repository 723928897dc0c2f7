-- uses: historical_fact
SELECT area_level, if(area_level = 'all', NULL, country) AS country, if(area_level = 'spot', spot_id, NULL) AS spot_id,
    month(timezone(timezone, timezone('UTC', observation_time)))::INT AS month_number, count(*) AS history_hours,
    avg(swell_height_m) AS swell_height_avg, max(swell_height_m) AS swell_height_max,
    avg(swell_period_s) AS swell_period_avg, avg(wind_speed_kmh) AS wind_speed_avg,
    avg(sea_surface_temperature_c) AS water_temperature_avg,
    avg((abs(fmod(wind_direction_deg - break_orientation_deg, 360) - 180) <= 45)::INT) AS offshore_share
FROM (
    SELECT *, unnest(['spot', 'country', 'all']) AS area_level FROM historical_fact JOIN surf_spots USING (spot_id)
)
GROUP BY 1, 2, 3, 4
