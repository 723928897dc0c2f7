-- uses: station_choice, active_tide_stations
WITH saved AS (
    SELECT choice.tide_station_id, choice.* EXCLUDE (tide_station_id, candidates, source_code, station_code),
        true AS commercial_use, true AS is_active, valid_from, valid_to,
        if(target.is_active, 'UPDATED', 'INSERTED') AS action, target.tide_station_id AS replaced
    FROM station_choice AS choice LEFT JOIN active_tide_stations AS target USING (spot_id)
    WHERE choice.tide_station_id IS NOT NULL
    QUALIFY spot_id = min(spot_id) OVER (PARTITION BY choice.tide_station_id)
        AND (choice.tide_station_id = replaced
            OR choice.tide_station_id NOT IN (SELECT tide_station_id FROM tide_stations))
)
SELECT * EXCLUDE (replaced) FROM saved
UNION ALL BY NAME
SELECT * EXCLUDE (ingested_at), 'KEPT' AS action
FROM tide_stations ANTI JOIN saved ON replaced = tide_stations.tide_station_id
