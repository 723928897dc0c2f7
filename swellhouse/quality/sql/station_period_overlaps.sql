SELECT one.tide_station_id, other.tide_station_id AS conflicting_station, spot_id,
    greatest(one.valid_from, other.valid_from) AS overlap_from, least(one.valid_to, other.valid_to) AS overlap_to
FROM tide_stations AS one JOIN tide_stations AS other USING (spot_id)
WHERE one.tide_station_id < other.tide_station_id
    AND coalesce(one.valid_from < other.valid_to, true) AND coalesce(other.valid_from < one.valid_to, true)
