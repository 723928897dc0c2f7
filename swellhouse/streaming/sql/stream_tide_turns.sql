-- uses: tide_hourly
WITH moving AS (
    SELECT tide_station_id, own.observation_time AS turning_time, own.water_level_m AS turning_level,
        if(own.water_level_m > earlier.water_level_m, 'HIGH', 'LOW') AS turning_kind
    FROM tide_hourly AS own JOIN tide_hourly AS earlier USING (tide_station_id)
    WHERE earlier.observation_time = own.observation_time - INTERVAL 1 HOUR
        AND abs(own.water_level_m - earlier.water_level_m) > 0.01
)
FROM moving
QUALIFY lead(turning_kind) OVER (PARTITION BY tide_station_id ORDER BY turning_time) <> turning_kind
