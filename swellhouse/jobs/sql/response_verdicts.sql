-- The daily feeds' responses; `row_count` is null for a rejected one.
-- uses: json_responses, accepted_hourly_responses, accepted_daylight_responses, accepted_tide_responses
FROM json_responses
LEFT JOIN (
    SELECT response_id, len(instants) * if(feed = 'forecast', 7, 1) AS row_count FROM accepted_hourly_responses
    UNION ALL
    SELECT response_id, json_array_length(doc, '$.days') FROM accepted_daylight_responses
    UNION ALL
    SELECT response_id, json_array_length(doc, '$.timeline') FROM accepted_tide_responses
) USING (response_id)
WHERE feed IN ('weather', 'marine', 'daylight', 'tides', 'forecast')
