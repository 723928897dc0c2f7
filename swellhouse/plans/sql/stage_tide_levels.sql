SELECT tide_station_id, observation_time, id, water_level_m, datum, units, ingested_at
FROM tide_levels
QUALIFY row_number() OVER (PARTITION BY tide_station_id, observation_time ORDER BY ingested_at DESC, id DESC) = 1
