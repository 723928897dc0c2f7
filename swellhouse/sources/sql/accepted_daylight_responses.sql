-- uses: json_responses, iso_times
WITH answers AS (
    FROM json_responses
    WHERE feed = 'daylight' AND json_type(doc, ['$.days', '$.tzid']) = ['ARRAY', 'VARCHAR']
        AND json_type(doc, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(doc, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.days[*].day_length'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.days[*].utc_offset'))
        AND json_array_length(doc, '$.days') = list_unique(list_filter(
            json_extract_string(doc, '$.days[*].date'), lambda text: try_cast(text AS DATE)::VARCHAR = text))
), sun_times AS (
    SELECT response_id, unnest(json_extract_string(entry, ['sunrise', 'sunset', 'dawn', 'dusk', 'first_light',
        'last_light', 'civil_twilight_begin', 'civil_twilight_end'])) AS time_text
    FROM (SELECT response_id, unnest(json_extract(doc, '$.days[*]')) AS entry FROM answers)
), readings AS (
    SELECT response_id, map_from_entries(list(DISTINCT (time_text, utc_time))) AS utc,
        count(utc_time) = count(*) AS readable
    FROM sun_times LEFT JOIN iso_times USING (time_text)
    WHERE time_text IS NOT NULL
    GROUP BY response_id
)
FROM answers LEFT JOIN readings USING (response_id)
WHERE readable IS NOT FALSE
