-- uses: json_responses, iso_times
WITH answers AS (
    FROM json_responses
    WHERE feed = 'tides' AND tide_station_id IS NOT NULL
        AND json_type(doc, ['$.timeline', '$.datum', '$.units']) = ['ARRAY', 'VARCHAR', 'VARCHAR']
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.timeline[*].level'))
), timelines AS (
    SELECT response_id, count(DISTINCT utc_time) AS instants,
        list({observation_time: utc_time, water_level_m: try_cast(entry ->> 'level' AS DOUBLE)}) AS samples
    FROM (SELECT response_id, unnest(json_extract(doc, '$.timeline[*]')) AS entry FROM answers)
    JOIN iso_times ON time_text = (entry ->> 'time')
    GROUP BY response_id
)
FROM answers LEFT JOIN timelines USING (response_id)
WHERE coalesce(instants, 0) = json_array_length(doc, '$.timeline')
