FROM tide_stations
WHERE is_active
QUALIFY tide_station_id = min(tide_station_id) OVER (PARTITION BY spot_id)
