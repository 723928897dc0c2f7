-- uses: ingest_buoy_readings
WITH trusted AS (
    SELECT * REPLACE (date_trunc('hour', observation_time) AS observation_time)
    FROM ingest_buoy_readings WHERE value_qc IN (1, 2)
), heights AS (
    SELECT spot_id, observation_time, count(*) AS height_readings, count(DISTINCT platform_id) AS platforms,
        avg(value) AS observed_height_m
    FROM trusted WHERE variable IN ('VHM0', 'VGHS') AND value > 0 GROUP BY ALL
), directions AS (
    SELECT spot_id, observation_time, avg(sin(radians(value))) AS east, avg(cos(radians(value))) AS north
    FROM trusted WHERE variable IN ('VMDR', 'VDIR') AND value BETWEEN 0 AND 360 GROUP BY ALL
)
SELECT heights.*,
    if(sqrt(east ** 2 + north ** 2) >= 1e-6, fmod(round(degrees(atan2(east, north)), 9), 360), NULL)
        AS observed_direction_deg
FROM heights LEFT JOIN directions USING (spot_id, observation_time)
