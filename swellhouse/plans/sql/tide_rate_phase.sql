-- uses: tide_hourly
WITH served AS (
    SELECT spot_id, observation_time, tide_station_id, water_level_m, valid_from
    FROM tide_hourly JOIN tide_stations USING (tide_station_id)
    WHERE coalesce(valid_from <= observation_time, true) AND coalesce(observation_time < valid_to, true)
)
SELECT own.spot_id, own.observation_time, own.tide_station_id, own.water_level_m,
    own.water_level_m - earlier.water_level_m AS tide_rate_m_per_hour,
    CASE WHEN abs(tide_rate_m_per_hour) <= 0.01 THEN 'STABLE' WHEN tide_rate_m_per_hour > 0 THEN 'RISING'
        WHEN tide_rate_m_per_hour < 0 THEN 'FALLING' ELSE 'UNKNOWN' END AS tide_phase
FROM served AS own
LEFT JOIN served AS earlier
    ON earlier.tide_station_id = own.tide_station_id
    AND earlier.observation_time = own.observation_time - INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY own.spot_id, own.observation_time ORDER BY own.valid_from DESC NULLS LAST, own.tide_station_id) = 1
