-- uses: ingest_buoy_readings, stage_marine
WITH forecasts AS (
    SELECT spot_id, observation_time AS moment, wave_height_m AS height FROM stage_marine WHERE wave_height_m >= 0
)
SELECT platform_id, observation_time, variable, readings.spot_id, value AS observed_height_m,
    if(observation_time - earlier.moment <= INTERVAL 3 HOURS, earlier.moment, NULL) AS time_before,
    if(later.moment - observation_time <= INTERVAL 3 HOURS, later.moment, NULL) AS time_after,
    if(time_before = time_after, earlier.height,
        (earlier.height * epoch(time_after - observation_time) + later.height * epoch(observation_time - time_before))
        / epoch(time_after - time_before)) AS model_height_m
FROM (FROM ingest_buoy_readings WHERE variable IN ('VHM0', 'VGHS') AND value_qc IN (1, 2) AND value > 0) AS readings
ASOF LEFT JOIN forecasts AS earlier ON earlier.spot_id = readings.spot_id AND observation_time >= earlier.moment
ASOF LEFT JOIN forecasts AS later ON later.spot_id = readings.spot_id AND observation_time <= later.moment
