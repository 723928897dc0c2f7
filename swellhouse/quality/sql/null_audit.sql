-- uses: stage_weather, stage_marine, ingest_buoy_readings, surf_conditions, historical_fact, spot_dimension
-- uses: stage_tide_levels
WITH filled AS (
    SELECT 'stage_weather' AS model, count(*) AS row_count, count(COLUMNS('itude$')) FROM stage_weather
    UNION ALL BY NAME
    SELECT 'stage_marine' AS model, count(*) AS row_count, count(COLUMNS('itude$')) FROM stage_marine
    UNION ALL BY NAME
    SELECT 'ingest_buoy_readings' AS model, count(*) AS row_count, count(COLUMNS('itude$')) FROM ingest_buoy_readings
    UNION ALL BY NAME
    SELECT 'surf_conditions' AS model, count(*) AS row_count,
        count(COLUMNS('^(wave|swell)_(height_m|direction_deg|period_s)$'))
    FROM surf_conditions
    UNION ALL BY NAME
    SELECT 'historical_fact' AS model, count(*) AS row_count,
        count(COLUMNS('^(wave|swell)_(height_m|direction_deg|period_s)$'))
    FROM historical_fact
    UNION ALL BY NAME
    SELECT 'spot_dimension' AS model, count(*) AS row_count, count(COLUMNS('^(break_|tide_|difficulty|source)'))
    FROM spot_dimension
    UNION ALL BY NAME
    SELECT 'tide_stations' AS model, count(*) AS row_count, count(COLUMNS('itude$|_km$')) FROM tide_stations
    UNION ALL BY NAME
    SELECT 'tide_levels' AS model, count(*) AS row_count, count(COLUMNS(['water_level_m', 'datum', 'units']))
    FROM stage_tide_levels
)
SELECT model, column_name, row_count, row_count - filled_rows AS null_count, null_count = 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (model, row_count)) INTO NAME column_name VALUE filled_rows)
