-- uses: latest_station_answers
WITH nearest AS (
    SELECT spot_id, station
    FROM (
        SELECT spot_id, unnest(json_extract(doc, '$[*]')) AS station,
            unnest(range(json_array_length(doc)::BIGINT)) AS step
        FROM latest_station_answers
    )
    WHERE (station ->> '$.license.commercial_use') = 'true'
        AND list_count(json_extract_string(station, ['id', 'name', 'distance'])) = 3
    QUALIFY row_number() OVER (PARTITION BY spot_id ORDER BY (station ->> 'distance')::DOUBLE, step) = 1
)
SELECT spot_id, json_array_length(doc)::INT AS candidates, station ->> 'id' AS tide_station_id,
    left(tide_station_id, nullif(instr(tide_station_id, '/'), 0) - 1) AS source_code,
    substr(tide_station_id, nullif(instr(tide_station_id, '/'), 0) + 1) AS station_code,
    station ->> 'name' AS station_name, (station ->> 'latitude')::DOUBLE AS latitude,
    (station ->> 'longitude')::DOUBLE AS longitude, (station ->> 'distance')::DOUBLE AS distance_to_spot_km,
    station ->> '$.source.name' AS source, station ->> '$.license.type' AS license, station ->> 'type' AS station_type,
    station ->> 'timezone' AS timezone, station ->> 'chart_datum' AS chart_datum,
    station ->> 'datums_source' AS datums_source
FROM latest_station_answers LEFT JOIN nearest USING (spot_id)
