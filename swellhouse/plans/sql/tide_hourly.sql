-- uses: stage_tide_levels
SELECT tide_station_id, date_trunc('hour', observation_time) AS observation_time, water_level_m, datum, units
FROM stage_tide_levels
SEMI JOIN (
    SELECT tide_station_id, min(sample.observation_time) AS observation_time
    FROM stage_tide_levels AS sample
    GROUP BY tide_station_id, date_trunc('hour', sample.observation_time)
) USING (tide_station_id, observation_time)
