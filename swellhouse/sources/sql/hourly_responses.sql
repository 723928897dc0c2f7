-- The well-formed responses with hourly arrays: their `times`, and `series`, a map of the other arrays.
-- uses: json_responses
WITH members AS (
    SELECT response_id, unnest(json_keys(doc, '$.hourly')) AS name, unnest(json_extract(doc, '$.hourly.*')) AS member,
        'temperature_2m|wind_(speed|direction|gusts)_10m|precipitation|cloud_cover' AS basic_weather,
        CASE feed
            WHEN 'forecast' THEN '(' || basic_weather || ')_previous_day[1-7]'
            WHEN 'weather_history' THEN basic_weather || '|visibility'
            WHEN 'weather' THEN basic_weather || '|visibility|apparent_temperature|(dew_point|relative_humidity)_2m'
                || '|rain|showers|snowfall|weather_code|cloud_cover_(low|mid|high)|pressure_msl|surface_pressure'
            WHEN 'marine_history' THEN '(swell_)?wave_(height|direction|period)|sea_surface_temperature'
            WHEN 'marine' THEN '(swell_|wind_)?wave_(height|direction|period|peak_period)|sea_surface_temperature'
                || '|sea_level_height_msl|ocean_current_(velocity|direction)'
        END AS known
    FROM json_responses
), typed AS (
    SELECT response_id, map_from_entries(list((name, try_cast(member AS DOUBLE[]))) FILTER (name <> 'time')) AS series,
        count(*) - 1 AS variables, min(json_array_length(member))::BIGINT AS shortest
    FROM members
    WHERE json_type(member) <> 'NULL' AND regexp_full_match(name, 'time|' || known)
    GROUP BY response_id
    HAVING bool_and(json_type(member) = 'ARRAY' AND list_has_all(
        if(name = 'time', ['VARCHAR'], ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL']), json_type(member, '$[*]')))
)
SELECT response_id, feed, run_date, spot_id, fetched_at, series, variables, shortest,
    json_extract_string(doc, '$.hourly.time[*]') AS times,
    unnest(json_transform(doc, '{"latitude": "DOUBLE", "longitude": "DOUBLE", "elevation": "DOUBLE"}'))
FROM json_responses JOIN typed USING (response_id)
WHERE json_type(doc, '$.hourly.time') = 'ARRAY'
    AND NOT list_has_any(json_type(doc, ['$.latitude', '$.longitude', '$.elevation']), ['VARCHAR', 'BOOLEAN',
        'ARRAY', 'OBJECT'])
