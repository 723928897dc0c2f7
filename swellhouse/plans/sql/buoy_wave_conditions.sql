-- uses: ingest_buoy_readings
SELECT spot_id, platform_id, observation_time, latitude, longitude,
    report['VHM0'] AS significant_wave_height_m, report['VTPK'] AS peak_wave_period_s,
    report['VMDR'] AS mean_wave_direction_deg, report['VTM02'] AS mean_wave_period_s,
    report['TEMP'] AS sea_surface_temperature_c, report['VAVH'] AS average_upper_third_wave_height_m,
    report['VAVT'] AS average_upper_third_wave_period_s, report['VZMX'] AS maximum_wave_height_zero_crossing_m,
    report['VEMH'] AS estimated_maximum_wave_height_m, report['VGHS'] AS generic_significant_wave_height_m,
    report['VGTA'] AS generic_average_wave_period_s, cardinality(report)::BIGINT AS variable_count
FROM (
    SELECT spot_id, platform_id, observation_time, latitude, longitude,
        map_from_entries(list((variable, value))) AS report
    FROM ingest_buoy_readings
    GROUP BY ALL
)
