-- uses: stage_weather, stage_marine, stage_forecast_history, tide_hourly, surf_conditions, forecast_evolution
-- uses: buoy_wave_conditions, spot_dimension, direction_window_dimension, hourly_fact, daily_fact, historical_fact
SELECT 'stage_weather' AS model, 'staging' AS layer, count(*) AS row_count, count(DISTINCT spot_id) AS spot_count
FROM stage_weather
UNION ALL SELECT 'stage_marine', 'staging', count(*), count(DISTINCT spot_id) FROM stage_marine
UNION ALL SELECT 'stage_forecast_history', 'staging', count(*), count(DISTINCT spot_id) FROM stage_forecast_history
UNION ALL SELECT 'tide_hourly', 'intermediate', count(*), NULL FROM tide_hourly
UNION ALL SELECT 'surf_conditions', 'intermediate', count(*), count(DISTINCT spot_id) FROM surf_conditions
UNION ALL SELECT 'forecast_evolution', 'intermediate', count(*), count(DISTINCT spot_id) FROM forecast_evolution
UNION ALL SELECT 'buoy_wave_conditions', 'intermediate', count(*), count(DISTINCT spot_id) FROM buoy_wave_conditions
UNION ALL SELECT 'spot_dimension', 'mart', count(*), count(DISTINCT spot_id) FROM spot_dimension
UNION ALL SELECT 'direction_window_dimension', 'mart', count(*), count(DISTINCT spot_id) FROM direction_window_dimension
UNION ALL SELECT 'hourly_fact', 'mart', count(*), count(DISTINCT spot_id) FROM hourly_fact
UNION ALL SELECT 'daily_fact', 'mart', count(*), count(DISTINCT spot_id) FROM daily_fact
UNION ALL SELECT 'historical_fact', 'mart', count(*), count(DISTINCT spot_id) FROM historical_fact
