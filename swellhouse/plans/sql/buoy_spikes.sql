-- uses: ingest_buoy_readings
SELECT platform_id, variable, observation_time, spot_id, value, value_qc,
    avg(value) OVER earlier AS baseline, count(*) OVER earlier AS baseline_readings
FROM ingest_buoy_readings
WHERE variable IN ('VHM0', 'VGHS', 'VAVH', 'VZMX', 'VEMH') AND value > 0
WINDOW earlier AS (PARTITION BY platform_id, variable ORDER BY observation_time
    RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY baseline_readings >= 3 AND round(value / baseline, 6) > 2
