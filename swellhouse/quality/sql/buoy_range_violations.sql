-- uses: buoy_wave_conditions
SELECT platform_id, observation_time, column_name, spot_id, bad_value
FROM (UNPIVOT buoy_wave_conditions ON COLUMNS('_(m|s|deg)$') INTO NAME column_name VALUE bad_value)
WHERE bad_value < 0 OR bad_value = 0 AND suffix(column_name, '_s') OR bad_value > 360 AND suffix(column_name, '_deg')
