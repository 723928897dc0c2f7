SELECT spot_id, count(*) AS stations, count(*) FILTER (is_active) AS active_stations,
    count(*) FILTER (valid_from >= valid_to) AS invalid_periods
FROM tide_stations
GROUP BY spot_id
HAVING active_stations <> 1 OR invalid_periods > 0
