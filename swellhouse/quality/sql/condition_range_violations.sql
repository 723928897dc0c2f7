-- uses: surf_conditions
SELECT spot_id, observation_time, column_name, bad_value
FROM (
    UNPIVOT surf_conditions ON COLUMNS('^(wind|wave|swell)_(direction_deg|height_m|period_s)$')
    INTO NAME column_name VALUE bad_value
)
WHERE bad_value < 0 OR bad_value = 0 AND suffix(column_name, '_s') OR bad_value > 360 AND suffix(column_name, '_deg')
