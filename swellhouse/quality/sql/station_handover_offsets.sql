-- uses: tide_hourly
WITH levels AS (
    FROM tide_hourly JOIN tide_stations USING (tide_station_id) WHERE water_level_m IS NOT NULL
)
SELECT a.tide_station_id AS station_a, b.tide_station_id AS station_b, spot_id, count(*) AS shared_hours,
    round(avg(b.water_level_m - a.water_level_m), 9) AS mean_offset,
    min(b.water_level_m - a.water_level_m) AS min_offset, max(b.water_level_m - a.water_level_m) AS max_offset,
    bool_and(a.datum IS NOT DISTINCT FROM b.datum AND a.units IS NOT DISTINCT FROM b.units) AS same_reference
FROM levels AS a JOIN levels AS b USING (spot_id, observation_time)
WHERE a.tide_station_id < b.tide_station_id
GROUP BY ALL
